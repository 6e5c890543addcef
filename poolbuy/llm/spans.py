"""Utilities for merging half-open spans ``[start, end)`` and removing them from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one row per ``key_cols`` group with a sorted ``spans`` array."""
    ordered_window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    grouped = with_run_starts.select(
        *key_cols, F.max("opening").over(ordered_window).alias("start"), "end"
    )
    merged = grouped.groupBy(*key_cols, "start").agg(F.max("end").alias("end"))
    return merged.groupBy(*key_cols).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the slices of the array ``items`` before, between and after the merged ``spans``."""

    def slice_gaps(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(size(array)))
        return zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    # Bind the array to a lambda argument so it is evaluated once rather than once per gap.
    return transform(F.array(items), slice_gaps)[0]
