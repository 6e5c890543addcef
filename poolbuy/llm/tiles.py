"""Pairwise comparison of two DataFrames by bucket, in bounded-size tasks and without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from poolbuy.sources.scratch import materialize

Compare = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]

_RESULTS_PER_BATCH = 256


def compare_in_buckets(
    left: DataFrame,
    right: DataFrame,
    salt_col: str,
    tile_size: int,
    compare: Compare,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each left-right pair of rows within a ``bucket`` exactly once.

    Both inputs must have the same columns. A bucket with more than ``tile_size`` rows on either side is split
    into a grid by the hash of ``salt_col``, limiting each tile to roughly that many rows per side.
    """
    combined_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    is_left = col("is_left")

    def count_splits(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / tile_size), lit(1))

    def get_salt(num_splits: Column) -> Column:
        return pmod(xxhash64(salt_col), num_splits)

    grids = combined_df.groupBy("bucket").agg(
        count_splits(is_left).alias("height"), count_splits(~is_left).alias("width")
    )
    skewed_buckets = materialize(grids.filter("height * width > 1"))
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    replica = col("copy")
    tiled_df = (
        combined_df.join(skewed_buckets, "bucket", "left")
        .withColumn(
            "copy",
            explode(sequence(lit(0), when(is_left, width).otherwise(height) - 1)),
        )
        .withColumn(
            "tile",
            when(is_left, get_salt(height) * width + replica).otherwise(
                replica * width + get_salt(width)
            ),
        )
        .drop("height", "width", "copy")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for left_batch, right_batch in _iter_tiles(batches):
            results.append(compare(left_batch, right_batch))
            if len(results) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    sorted_df = tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", is_left.desc()
    )
    return sorted_df.mapInArrow(compare_tiles, schema)


def _iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the left and right rows of each tile, skipping tiles where either side is empty."""
    for tile in _iter_runs(batches):
        if 0 < (left_count := tile["is_left"].true_count) < len(tile):
            yield tile.slice(0, left_count), tile.slice(left_count)


def _iter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = np.diff(rows["bucket"].to_numpy()) | np.diff(
            rows["tile"].to_numpy()
        )
        starts = [0, *(np.flatnonzero(key_changes) + 1).tolist()]
        for start, stop in pairwise(starts):
            yield rows.slice(start, stop - start)
        pending = [rows.slice(starts[-1])]
    yield from pending
