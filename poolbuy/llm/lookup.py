"""Count keys extracted from texts, such as words or byte n-grams, and sum per-key weights for each text.

The key table grows with the corpus, so it is never broadcast in full. A bounded number of the most frequent keys
is broadcast, which resolves most occurrences map-side. The remaining occurrences are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from poolbuy.llm import documents
from poolbuy.llm.blocks import split_into_blocks
from poolbuy.llm.scratch import materialize_and_free

# Use smaller blocks in tasks that also hold the broadcast keys in memory.
_LOOKUP_BLOCK_BYTES = 2**18

# Longer keys always go through the join, so capping the number of broadcast keys also caps their size in bytes.
_MAX_COMMON_KEY_BYTES = 32


@dataclass(frozen=True)
class KeySpec:
    """A key extractor (one non-empty list per text), the keys' SQL ``type``, and the maximum number to broadcast."""

    of_texts: Callable[[pa.Array], pa.LargeListArray]
    type: str
    max_common: int


def count_keys(docs: DataFrame, key_spec: KeySpec, is_training: Column) -> DataFrame:
    """Count the occurrences of each ``key`` in all ``docs`` (``uses``) and in the ``is_training`` rows (``n``)."""
    texts_df = docs.select(
        documents.text(), coalesce(is_training, lit(False)).alias("learn")
    )
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: _count_keys_per_block(batches, key_spec),
        f"key {key_spec.type}, n long, uses long",
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")
    )


def sum_weights(docs: DataFrame, key_spec: KeySpec, weights_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``n_keys``, and the sum of each weight over its keys.

    ``weights_df`` is read several times. It must contain every ``key`` in ``docs``, its ``uses``, and the
    weight columns as doubles.
    """
    weight_cols = weights_df.drop("key", "uses").columns
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        _get_most_frequent_keys(weights_df, key_spec.max_common).toArrow()
    )

    def sum_broadcast_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(broadcast_weights.value["key"].to_numpy())
        # Missing keys get index -1, which selects the appended zero weight.
        weight_arrays = {
            name: np.append(broadcast_weights.value[name].to_numpy(), 0.0)
            for name in weight_cols
        }
        for block in split_into_blocks(batches, _LOOKUP_BLOCK_BYTES):
            key_lists = key_spec.of_texts(block["text"])
            indices, offsets = (
                _lookup_indices(key_index, key_lists.values),
                key_lists.offsets.to_numpy(),
            )
            unmatched_positions = np.flatnonzero(indices < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(unmatched_positions, offsets),
                key_lists.values.take(unmatched_positions),
            )
            sums = {
                name: np.add.reduceat(weight_arrays[name][indices], offsets[:-1])
                for name in weight_cols
            }
            id_arrays = {name: block[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                {**id_arrays, "n_keys": np.diff(offsets), "rare": rare_keys, **sums}
            )

    base_schema = (
        f"doc_id long, text_hash long, n_keys long, rare array<{key_spec.type}>"
    )
    texts_df = docs.select(documents.doc_id(), documents.text_hash(), documents.text())
    partial_sums_df = texts_df.mapInArrow(
        sum_broadcast_weights,
        ", ".join([base_schema, *(f"{name} double" for name in weight_cols)]),
    )
    partial_sums_df = materialize_and_free(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_sums_df = (
        partial_sums_df.select("row", explode("rare").alias("key"))
        .join(weights_df, "key")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("rest"))
    )
    totals = (
        (col(name) + zeroifnull(col("rest")[name])).alias(name) for name in weight_cols
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").select(
        "doc_id", "text_hash", "n_keys", *totals
    )


def _count_keys_per_block(
    batches: Iterable[pa.RecordBatch], key_spec: KeySpec
) -> Iterator[pa.RecordBatch]:
    """Yield key counts per block. Spark combines them before the shuffle in a partial aggregation that can spill."""
    for block in split_into_blocks(batches):
        for is_training in (True, False):
            if len(
                texts := block["text"].filter(pc.equal(block["learn"], is_training))
            ):
                distinct_keys, counts = _count_values(key_spec.of_texts(texts).values)
                yield pa.record_batch(
                    {"key": distinct_keys, "n": counts * is_training, "uses": counts}
                )


def _count_values(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(values.type):
        distinct_values, counts = np.unique(values.to_numpy(), return_counts=True)
        return pa.array(distinct_values), counts
    distinct_values, counts = values.value_counts().flatten()
    return distinct_values, counts.to_numpy()


def _lookup_indices(index: pd.Index, values: pa.Array) -> np.ndarray:
    """Return each value's position in ``index``, or -1. Only distinct strings are converted to Python objects."""
    if pa.types.is_integer(values.type):
        return index.get_indexer(values.to_numpy())
    encoded = values.dictionary_encode()
    return index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices
    ]


def _get_most_frequent_keys(weights_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys, using a histogram of ``uses`` to avoid a single-task sort."""
    is_short = octet_length(col("key").cast("string")) <= _MAX_COMMON_KEY_BYTES
    eligible_df = weights_df.where(is_short & (col("uses") > 0))
    frequency_bucket = floor(4 * log2("uses"))
    selected_buckets = []
    for bucket, count in sorted(
        eligible_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) >= 0:
            selected_buckets.append(bucket)
    return eligible_df.where(frequency_bucket.isin(selected_buckets)).drop("uses")
