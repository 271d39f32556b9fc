"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the component size, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import join_lookup
from tidemark.scratch import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Edges are ``(high, low)`` with ``high > low``. The smallest node has no output row of its own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _rewire(edges, "low", high="high", low="coalesce(smallest, low)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _rewire(edges, "high", high="IF(low = smallest, high, low)", low="smallest")


def _rewire(edges: DataFrame, join_key: str, high: str, low: str) -> DataFrame:
    """Rewrite each edge using the SQL expressions ``high`` and ``low``, then deduplicate.

    Both can reference ``smallest``, the minimum of the ``join_key`` endpoint's smaller neighbours.
    """
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.expr("min(low) AS smallest")
    )
    joined = join_lookup(
        edges,
        min_neighbours,
        [join_key],
        spread_by="low" if join_key == "high" else "high",
    )
    return materialize_as_table(
        joined.selectExpr(f"{high} AS high", f"{low} AS low").distinct()
    )
