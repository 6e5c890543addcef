"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, desc, greatest, row_number
from pyspark.sql.types import StructType

# Maximum number of ids to broadcast: a few tens of megabytes as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a small literal DataFrame. Rows passed as Arrow are embedded in the plan and need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def latest_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the latest row per ``key``, ranked by ``order`` descending with nulls last.

    Spark selects the top rows within each input partition before the shuffle, so a hot key shuffles few rows.
    """
    latest_first = Window.partitionBy(*key).orderBy(*(desc(column) for column in order))
    return (
        rows.withColumn("_place", row_number().over(latest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def clear_partitioning(rows: DataFrame, *keys: str) -> DataFrame:
    """Hide the existing partitioning on ``keys`` from the planner without changing the data.

    Adaptive query execution splits a skewed join key across tasks only if no other operator shares the
    join's shuffle. Use this between a join and an aggregation, window or second join on the same key.
    It adds no shuffle to a broadcast join.
    """
    return rows.withColumns({key: greatest(key, key) for key in keys})


def prepare_semi_join_keys(
    rows: DataFrame, *key: str, hashed: bool = False
) -> DataFrame:
    """Select the ``key`` columns for a semi join, count the rows eagerly, and broadcast them if there are few enough.

    Spark estimates a filtered table at its unfiltered size, so it would shuffle the other side before seeing its
    real size. Above the limit, ``hashed`` hints a shuffle hash join: keys are partitioned and the other side is not sorted.
    """
    ids = rows.select(*key)
    if ids.count() <= MAX_BROADCAST_IDS:
        return broadcast(ids)
    return ids.hint("shuffle_hash") if hashed else ids


def clustered_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so that a filter on the first column can skip most of the written files.

    Partitioning by value would create millions of directories. The other columns spread a hot value over many files.
    """
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
