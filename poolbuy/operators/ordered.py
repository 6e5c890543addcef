"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task, and one group may contain a third of a table. This module splits
large groups into contiguous slices. The window runs within each slice, then over one summary row per slice to
carry state across slice boundaries. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from poolbuy.sources.scratch import materialize_with_metrics

# Average number of rows per slice.
SLICE_ROWS_SETTING = "spark.poolbuy.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Limits the size of both broadcasts below. Past this limit, slices get larger rather than more numerous.
MAX_BOUNDARIES = 50_000

# One in this many sampled rows becomes a boundary. Oversampling balances the slices and avoids splitting small groups.
SAMPLES_PER_BOUNDARY = 8


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    ``over`` applies it to a column. ``summarize`` aggregates a slice's values, given their sort keys, into a single
    summary value. ``combine`` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda within, across: zeroifnull(within) + zeroifnull(across),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda within, across: coalesce(across, within),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the previous row (lag), or null for the group's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda column, window: lag(column).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the next row (lead), or null for the group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda column, window: lead(column).over(window),
        min_by,
        coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    in_order: bool = False,
    slice_rows: int = DEFAULT_SLICE_ROWS,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each of ``measures``, partitioned by ``by``, or computed over all rows if ``by`` is empty.

    ``order`` sorts ascending with nulls first and must be unique within each group. With ``in_order``, the
    result is globally sorted by group and order without an extra shuffle. ``rows`` is materialized eagerly
    and evaluated only once. The session config, if set, overrides ``slice_rows``.
    """
    columns = rows.columns
    if not by:
        rows = rows.withColumn("_group", lit(0))
        by = ["_group"]
    rows, metrics = materialize_with_metrics(rows, count=count("*"))
    slice_rows = int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(slice_rows)))
    boundaries = _sample_boundaries(rows, by, order, metrics["count"], slice_rows)

    partition_cols = list(by)
    if boundaries is not None:
        rows = _with_slice(rows, by, order, boundaries)
        partition_cols = [*by, "_slice"]
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    result = (
        rows.repartitionByRange(*partition_cols) if in_order else rows
    ).withColumns(
        {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }
    )
    if boundaries is not None:
        result = _null_safe_left_join(
            result, _compute_slice_carryover(rows, by, order, measures), partition_cols
        )

    def combine_measure(name: str) -> Column:
        return measures[name].combine(
            col(name), lit(None) if boundaries is None else col(f"_across_{name}")
        )

    return result.select(
        *columns, *(combine_measure(name).alias(name) for name in measures)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The large ``groups`` with their sorted boundaries (``_cuts``). ``most`` is the maximum boundary count per group."""

    groups: DataFrame
    most: int


def _sample_boundaries(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    row_count: int,
    slice_rows: int,
) -> _SliceBoundaries | None:
    """Return slice boundaries, or None if no group is large enough to split.

    Boundaries are rows sampled by hash, so each group gets a number proportional to its size, and they can separate
    rows with equal timestamps. The sample affects only partition balance, never the result.
    """
    if row_count < 2 * slice_rows:
        return None
    sample_size = SAMPLES_PER_BOUNDARY * min(row_count // slice_rows, MAX_BOUNDARIES)
    sampled = (
        rows.select(
            *by,
            struct(*order).alias("_cut"),
            (xxhash64(*by, *order) / 2.0**64 + 0.5).alias("_lot"),
        )
        .filter(col("_lot") < 2 * sample_size / row_count)
        .orderBy("_lot")
        .limit(sample_size)
    )
    boundaries = F.filter(
        sort_array(collect_list("_cut")),
        lambda _, index: (index + 1) % SAMPLES_PER_BOUNDARY == 0,
    )
    groups = (
        sampled.groupBy(*by).agg(boundaries.alias("_cuts")).filter("size(_cuts) > 0")
    )
    groups, metrics = materialize_with_metrics(groups, most=F.max(size("_cuts")))
    return _SliceBoundaries(groups, metrics["most"]) if metrics["most"] else None


def _with_slice(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    boundaries: _SliceBoundaries,
) -> DataFrame:
    """Add ``_slice``, the number of boundaries before the row in its group, and ``_is_cut``, true for split groups."""
    # The binary search is unrolled so that it stays in codegen and never copies the array. Do not filter
    # on _slice: predicate pushdown would double the size of the filter expression at each step.
    sliced = _null_safe_left_join(rows, boundaries.groups, by).selectExpr(
        "*", "_cuts IS NOT NULL AS _is_cut", "0 AS _slice"
    )
    for step in (2**bit for bit in reversed(range(boundaries.most.bit_length()))):
        is_after_boundary = (
            f"get(_cuts, _slice + {step - 1}) < struct({', '.join(order)})"
        )
        sliced = sliced.withColumn(
            "_slice", expr(f"_slice + IF({is_after_boundary}, {step}, 0)")
        )
    return sliced.drop("_cuts")


def _compute_slice_carryover(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute each slice's carryover from the other slices in its group. There are at most two slices per boundary."""
    sort_key = struct(*order)
    summaries = (
        sliced.filter("_is_cut")
        .groupBy(*by, "_slice")
        .agg(
            *(
                measure.summarize(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    window = Window.partitionBy(*by).orderBy("_slice")
    carryover_cols = (
        measure.over(col(name), window).alias(f"_across_{name}")
        for name, measure in measures.items()
    )
    return summaries.select(*by, "_slice", *carryover_cols)


def _null_safe_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a broadcast table whose size is bounded by ``MAX_BOUNDARIES``. Null keys match, as in a window."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        broadcast(lookup.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
