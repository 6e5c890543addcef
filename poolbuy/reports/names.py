"""Fuzzy name matching to detect requests for suppliers and products that may already exist."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from poolbuy.database import Database
from poolbuy.operators.edits import find_nearest_texts
from poolbuy.operators.frames import clear_partitioning, union_all
from poolbuy.schema import CREATE_REQUEST, PRODUCT, SUPPLIER
from poolbuy.sources.scratch import materialize

NAME_COLUMNS = {SUPPLIER: "supplier_name", PRODUCT: "product_name"}


def fuzzy_match_requests(db: Database) -> DataFrame:
    """Return each supplier or product request with its closest match and match count within edit distance 2."""
    requests = union_all(
        db[CREATE_REQUEST]
        .filter(col("target_table") == table.name)
        .selectExpr("request_id", "target_table AS kind", f"{name_col} AS text")
        for table, name_col in NAME_COLUMNS.items()
    )
    existing_names = union_all(
        db.rows(table, name_col).selectExpr(
            f"{table.key} AS id", f"'{table}' AS kind", f"{name_col} AS text"
        )
        for table, name_col in NAME_COLUMNS.items()
    )
    requests = materialize(_normalize_text(requests))
    has_name = col("text") != ""
    matches = find_nearest_texts(
        requests.filter(has_name), _normalize_text(existing_names).filter(has_name)
    )
    return requests.join(
        clear_partitioning(matches, "text"), ["kind", "text"], "left"
    ).selectExpr(
        "request_id",
        "kind AS target_table",
        "match_id",
        "distance",
        "coalesce(match_count, 0) AS match_count",
    )


def _normalize_text(df: DataFrame) -> DataFrame:
    """NFKC-normalize, lowercase and remove whitespace from ``text``, which must be the last column.

    Normalization runs in Python because Spark has no built-in NFKC function.
    """

    def normalize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text and unicodedata.normalize("NFKC", text).lower()
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, batch["text"].type)
            )

    return df.mapInArrow(normalize_batches, df.schema).withColumn(
        "text", regexp_replace("text", r"\p{IsWhite_Space}+", "")
    )
