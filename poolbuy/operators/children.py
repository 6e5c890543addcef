"""Deduplicate a large child table and join it to its parent table in one shuffle, with bounded partition sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from poolbuy.operators.frames import create_literal_df

# Target row counts per task and per salt bucket of a single parent key.
TASK_ROWS = 1_000_000
LANE_ROWS = 100_000

# Approximate number of rows sampled per salt bucket to detect hot keys.
_SAMPLES_PER_SALT = 100


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count from a row count. Spark uses compressed size, a poor proxy for task memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def distinct_with_parent(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct rows of ``children``, left joined to ``parents``.

    Duplicates share a parent key, so the join's shuffle also co-locates them. Hot parent keys, including null, are
    salted by a hash of the child's ``key``, and the parent row is replicated for each salt. The number of salts
    is an estimate, which affects only partition balance.
    """
    child_count, hot_keys = _count_and_find_hot_keys(children, key, parent_key)
    num_salts = coalesce("_lanes", lit(1))
    is_hot_key = col(parent_key).eqNullSafe(col("_crowded"))
    child_salt = pmod(F.hash(key), num_salts)
    parent_salts = explode(sequence(lit(0), num_salts - 1))
    num_partitions = estimate_num_partitions(children.sparkSession, child_count)
    join_keys = [parent_key, "_lane"]
    salted_children, salted_parents = (
        df.join(broadcast(hot_keys), is_hot_key, "left")
        .select(*df.columns, salt.alias("_lane"))
        .repartition(num_partitions, *join_keys)
        for df, salt in ((children, child_salt), (parents, parent_salts))
    )
    return (
        salted_children.distinct()
        .join(salted_parents, join_keys, "left")
        .select(*children.columns, *parents.drop(parent_key).columns)
    )


def _count_and_find_hot_keys(
    children: DataFrame, key: str, parent_key: str
) -> tuple[int, DataFrame]:
    """In one scan, count ``children`` and find the hot parent keys (``_crowded``) and their salt counts (``_lanes``)."""
    stride = max(1, LANE_ROWS // _SAMPLES_PER_SALT)
    is_sampled = pmod(xxhash64(key), lit(stride)) == 0
    observation = Observation()
    hot_keys = (
        children.groupBy(
            is_sampled.alias("_is_probe"),
            when(is_sampled, col(parent_key)).alias("_crowded"),
        )
        .count()
        .observe(observation, zeroifnull(F.sum("count")).alias("rows"))
        .filter("_is_probe")
        .select("_crowded", ceil(col("count") * stride / LANE_ROWS).alias("_lanes"))
        .filter("_lanes > 1")
    )
    collected_hot_keys = create_literal_df(
        children.sparkSession, hot_keys.collect(), hot_keys.schema
    )
    return observation.get["rows"], collected_hot_keys
