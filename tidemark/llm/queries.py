"""Predefined queries that apply each corpus operator to a directory of tables.

Each query takes ``(spark, data_dir)``. Queries that write files use a new directory under
``spark.checkpoint.dir``, and report sizes and digests of the data they read back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    language,
    lengths,
    packing,
    quality,
    repeats,
    secret_scan,
    similarity,
    token_shards,
    warc,
)
from tidemark.llm.encoding import ID_TYPE
from tidemark.scratch import scratch_folder

_TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# End-of-document token ids for token shards and packed sequences.
SHARD_END_ID = 2
SEQUENCE_END_ID = 0

# Plain text can be split anywhere, so it is worth splitting to fill gaps of this many tokens.
_MIN_GAP_TO_FILL = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, with the best-covered item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return decontamination.detect_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read back each page's payload size, digest and record metadata."""
    output_dir = scratch_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    captures = warc.read_captures(spark, output_dir).selectExpr(
        "record_id",
        "IF(problem IS NULL, record_type, raise_error(problem)) AS record_type",
        "page_id",
        "refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return warc.resolve_revisits(
        captures, ["payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


WARC_ROUND_TRIP_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            nullif(min(page_id) OVER (PARTITION BY html), page_id) AS earlier
        FROM pages
    ), referring AS (SELECT *, if(payload_bytes >= 100, earlier, NULL) AS refers_to FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring
"""


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    shards = token_shards.write_shards(
        documents, scratch_folder(spark, "tokens"), SHARD_END_ID
    )
    return shards.documents().selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a pattern-span digest."""
    scanned = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = secret_scan.PATTERN_KINDS
    return scanned.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_spans(*kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens and return the segments."""
    return packed_segments(read_corpus_table(spark, data_dir, "documents"))


def packed_segments(documents: DataFrame) -> DataFrame:
    """Pack plain-text documents and return each segment's position and token id checksum."""
    sequences = packing.pack(
        documents, SEQUENCE_END_ID, fill_gaps_from=_MIN_GAP_TO_FILL
    )
    return packing.unpack(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return similarity.cluster_by_similarity(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the whole corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        documents, quality.fit_language_profiles(documents)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    prototypes = language.fit_prototypes(documents.filter(~held_out))
    return language.identify_language(documents, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and output hash."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
    strings AS (
        SELECT doc_id, unnest(range(1, octet_length(bytes) + 1)) AS place,
            unnest([bytes[i:i + 99] FOR i IN range(1, octet_length(bytes) + 1)]) AS string
        FROM texts
    ), starts AS (
        SELECT doc_id, place, hex(string[1:1]) AS byte, octet_length(string) = 100
            AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeated
        FROM strings
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (in_text ROWS 99 PRECEDING) AS removed,
            bool_or(repeated) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS continues
        FROM starts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
            AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of token lengths, with what a context limit at each length retains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return lengths.with_suffix_sums(lengths.length_histogram(documents))
