"""Aggregations over overlapping intervals, without generating the overlapping pairs.

Intervals are indexed by start within each group. The later-starting intervals that overlap a given one then form a
contiguous index range, which decomposes into a few aligned (dyadic) blocks of size 1, 2, 4, ... Two intervals
overlap if and only if one falls in a block of the other's range, so overlaps can be aggregated by block. A group
of n intervals produces about n log n rows, even if all of them overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    concat,
    count,
    expr,
    flatten,
    inline,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from poolbuy.operators.ordered import group_sum, with_window_measures, sum_before
from poolbuy.sources.scratch import materialize


def overlap_summary(
    intervals: DataFrame, key: str, by: str, start: str, end: str, value: str
) -> DataFrame:
    """Return each interval's ``key``, ``by`` and ``value``, with ``overlap_count`` and ``least_overlapping``.

    These are the count and minimum ``value`` of the other intervals in its group that overlap it.
    Intervals are half-open, ``[start, end)``, and must not be empty.
    """
    passthrough_cols = [key, by, value]
    indexed = materialize(_index_intervals(intervals, passthrough_cols, start, end))
    interval_blocks = indexed.select(
        *passthrough_cols, inline(concat(_containing_blocks(), _range_cover_blocks()))
    )

    block_keys = [by, "level", "block", "in_run"]
    block_stats = (
        interval_blocks.groupBy(*block_keys)
        .agg(count("*").alias("found"), F.min(value).alias("least"))
        .withColumn("in_run", ~col("in_run"))
    )
    return (
        interval_blocks.join(block_stats, block_keys, "left")
        .groupBy(*passthrough_cols)
        .agg(
            zeroifnull(F.sum("found")).alias("overlap_count"),
            F.min("least").alias("least_overlapping"),
        )
    )


def _index_intervals(
    intervals: DataFrame, passthrough_cols: list[str], start: str, end: str
) -> DataFrame:
    """Compute each interval's 0-based index ``number``, ``run_end`` (first index past its end) and ``group_size``."""
    key, by, _ = passthrough_cols
    events = intervals.selectExpr(
        *passthrough_cols, f"stack(2, {start}, 1, {end}, 0) AS (at, is_start)"
    )
    is_start = col("is_start")
    # End events sort before start events at the same time, so adjacent intervals do not overlap.
    running_counts = with_window_measures(
        events,
        [by],
        ["at", "is_start", key],
        started=sum_before(is_start),
        group_size=group_sum(is_start),
    )
    return running_counts.groupBy(*passthrough_cols, "group_size").agg(
        F.min("started").alias("number"), F.max("started").alias("run_end")
    )


def _levels(max_length: Column) -> Column:
    """Return the levels whose blocks, of size 2 ** level, fit in a range of the given length."""
    return sequence(lit(0), length(F.bin(max_length)) - 1)


def _block(level: Column, block_index: Column, in_range: bool) -> Column:
    return struct(
        level.alias("level"), block_index.alias("block"), lit(in_range).alias("in_run")
    )


def _block_of(index_col: str, level: Column) -> Column:
    return call_function("shiftright", col(index_col), level)


def _containing_blocks() -> Column:
    """Return the blocks that contain the interval's own index, one per level."""
    levels = _levels(col("group_size") - 1)
    return transform(
        levels, lambda level: _block(level, _block_of("number", level), False)
    )


def _range_cover_blocks() -> Column:
    """Return the minimal set of blocks covering the indexes strictly between ``number`` and ``run_end``."""

    def blocks_at_level(level: Column) -> Column:
        first = _block_of("number", level) + 1
        stop = _block_of("run_end", level)
        # Sibling blocks merge at the next level, so emit only an unpaired block at either end.
        return array(
            when(
                (first < stop) & (first.bitwiseAND(1) == 1), _block(level, first, True)
            ),
            when(
                (first < stop) & (stop.bitwiseAND(1) == 1),
                _block(level, stop - 1, True),
            ),
        )

    return array_compact(
        flatten(transform(_levels(expr("run_end - number - 1")), blocks_at_level))
    )
