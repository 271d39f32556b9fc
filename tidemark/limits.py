"""Size limits used to select execution strategies. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum row count for broadcasting a narrow lookup table. Larger tables are shuffled.
BROADCAST_ROWS = Limit("spark.tidemark.maxBroadcastRows", 1_000_000)

# Ordered processing uses one slice per core, subject to these row count bounds.
MIN_SLICE_ROWS = Limit("spark.tidemark.minSliceRows", 20_000)
MAX_SLICE_ROWS = Limit("spark.tidemark.maxSliceRows", 2_000_000)

# Bytes of input files read per cluster core in each micro-batch.
BATCH_BYTES_PER_CORE = Limit("spark.tidemark.batchBytesPerCore", 256 * 2**20)

# Kafka messages read per core in each micro-batch.
BATCH_MESSAGES_PER_CORE = Limit("spark.tidemark.batchMessagesPerCore", 2_000_000)

# Maximum number of distinct values per sensor that a task holds in memory.
HISTOGRAM_VALUES = Limit("spark.tidemark.maxHistogramValues", 50_000)

# Sensors per block for pairwise comparisons within a gateway.
BLOCK_SENSORS = Limit("spark.tidemark.blockSensors", 256)
