"""Column expressions for documents, and helpers that join per-document results back to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from poolbuy.sources.scratch import materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of keys or spans to broadcast: on the order of a hundred megabytes as a hash table.
MAX_BROADCAST_ENTRIES = 1_000_000


def text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def extract_words(text_col: Column) -> Column:
    return regexp_extract_all(text_col, lit(WORD_PATTERN), 0)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id`` without shuffling the text itself."""
    return xxhash64(text()).alias("text_hash")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_value_column(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join the two-column (key, value) ``lookup_df`` to ``docs``. Return the result and the value column's name."""
    key_col = get_unused_column_name(docs, "key")
    value_col = get_unused_column_name(docs, "value")
    joined_df = docs.join(
        lookup_df.toDF(key_col, value_col), join_key == col(key_col), how
    )
    return joined_df.drop(key_col), value_col


def broadcast_if_small(df: DataFrame, entry_count: Column) -> DataFrame:
    """Materialize ``df`` and broadcast it if the ``entry_count`` aggregate is small, to avoid shuffling the texts."""
    df, metrics = materialize_with_metrics(df, entries=zeroifnull(entry_count))
    return broadcast(df) if metrics["entries"] <= MAX_BROADCAST_ENTRIES else df


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id`` and ``text_hash``."""
    keys_df = excluded_df.select(
        struct("doc_id", "text_hash").alias("document"), lit(True).alias("is_unwanted")
    )
    return join_value_column(
        docs,
        struct(doc_id(), text_hash()),
        broadcast_if_small(keys_df, count("*")),
        "left_anti",
    )[0]


def take(
    docs: DataFrame, copies_df: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Emit each document as many times as its total ``copies`` in ``copies_df``, shuffling the texts only once.

    Rows are first deduplicated on ``doc_id``, text and the ``also_by`` columns.
    """
    # A struct key would be cast for the join, which would prevent it from reusing the window's shuffle.
    key_col = get_unused_column_name(docs, "document")
    row_number_col = get_unused_column_name(docs, "place")
    keyed_df = docs.withColumn(
        key_col, to_json(struct(doc_id(), text_hash(), *also_by))
    )
    tiebreaker = to_json(struct(docs.drop("text")["*"]))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn(row_number_col, row_number).filter(
        col(row_number_col) == 1
    )

    counts_df = copies_df.groupBy(to_json(struct("doc_id", "text_hash", *also_by))).agg(
        F.sum("copies").alias("copies")
    )
    joined_df, copies_col = join_value_column(
        deduplicated_df, col(key_col), counts_df.filter("copies > 0"), "inner"
    )
    return joined_df.withColumn(
        row_number_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, row_number_col, copies_col)
