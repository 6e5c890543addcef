"""Pipeline that turns raw documents into packed training sequences using the ``poolbuy.llm`` operators.

Each stage takes a Spark session, the previous stage's full output, and the input table directory. Its output is
materialized as Parquet and read back for the next stage. Every stage except the last preserves its input columns,
including any extra ones, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from poolbuy.llm import jobs, mixing, packing, quality, secrets, simhash
from poolbuy.llm.scratch import materialize_and_free
from poolbuy.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules, including null and empty ones. Duplicate rows get the same outcome."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate group. Texts with no words form one group."""
    return simhash.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` on redacted rows. Other rows pass through unchanged."""
    redacted_df = secrets.redact(docs, secrets.scan(docs, ["doc_id"], Store(spark)))
    if "n_chars" not in docs.columns:
        return redacted_df
    is_redacted = col("text").contains(secrets.PLACEHOLDER)
    return redacted_df.withColumn(
        "n_chars", when(is_redacted, length("text")).otherwise(col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Repeated rows keep their ``doc_id``."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its position and token ids. Duplicates are kept; null text is treated as empty."""
    packed_df = packing.pack(jobs.chunk_for_packing(docs), jobs.SEQUENCE_TOKENS).pieces
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free(stage(spark, docs, sf_dir))
    return docs
