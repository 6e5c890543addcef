"""Sequence packing with best-fit decreasing, using lower bounds to certify optimality or trigger repacking.

Pieces are hash-partitioned into pools small enough for one task. Each pool is packed and compared with a lower
bound from dual feasible functions (Fekete and Schepers, 2001). A pool that meets its bound is optimal and final.
Pools with an optimality gap keep their full sequences; the remaining sequences are shuffled into new pools and
repacked. A new packing replaces the previous one only if it uses fewer sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from poolbuy.llm.blocks import lengths_to_offsets
from poolbuy.llm.documents import join_value_column, get_unused_column_name
from poolbuy.llm.scratch import sparing_resources
from poolbuy.operators.frames import union_all
from poolbuy.sources.scratch import materialize_with_metrics

POOL_PIECES = 32_768
MAX_EXCHANGES = 3

# Number of dual feasible step functions evaluated for each lower bound.
_MAX_DUAL_FEASIBLE_STEPS = 20

_PLACEMENT_SCHEMA = "piece_id long, length long, sequence_id long, offset long, pool long, sequences long, bound long, fill long"


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces`` with their ``sequence_id`` and ``offset``, plus one ``certificates`` row per pool.

    A certificate holds the 0-based ``exchange`` round, the ``pool``, its number of ``sequences`` and a lower ``bound``.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Pack ``pieces`` by ``length`` into sequences of at most ``capacity`` tokens, contiguously from offset 0.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Duplicate rows are
    packed separately, and pieces of equal length are placed in input order. Raise ``ValueError`` if any length is
    null, less than 1 or greater than ``capacity``.
    """
    piece_id_col = get_unused_column_name(pieces, "piece_id")
    length = col("length").cast("long")
    with sparing_resources(pieces.sparkSession):
        with_ids, metrics = materialize_with_metrics(
            pieces.withColumn(piece_id_col, monotonically_increasing_id()),
            misfits=count("*") - count_if(length.between(1, capacity)),
            loose=count_if(length < capacity),
        )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces do not have a length from 1 to {capacity}."
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("piece_id"), capacity)

    singletons = with_ids.select(
        piece_id_col, length, piece_id_col, lit(0).cast("long")
    )
    singletons = singletons.toDF("piece_id", "length", "sequence_id", "offset")
    finalized = [singletons.filter(length == capacity)]
    certificates = []
    pending = singletons.filter(length < capacity)
    needs_repacking = (col("sequences") > col("bound")) & (col("fill") < capacity)
    for exchange in range(max_exchanges + 1):
        num_pools = max(-(-metrics["loose"] // pool_pieces), 1)
        partitioned = pending.withColumn(
            "pool", pmod(xxhash64("sequence_id", lit(exchange)), num_pools)
        )
        placed = partitioned.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
        placed, metrics = materialize_with_metrics(
            placed, loose=count_if(needs_repacking)
        )
        certificates.append(
            placed.select(
                lit(exchange).alias("exchange"), "pool", "sequences", "bound"
            ).distinct()
        )
        finalized.append(placed.filter(~needs_repacking).select(singletons.columns))
        pending = placed.filter(needs_repacking).select(singletons.columns)
        if num_pools == 1 or not metrics["loose"]:
            break

    placements = union_all([*finalized, pending]).select(
        "piece_id", struct("sequence_id", "offset")
    )
    joined, placement_col = join_value_column(
        with_ids, col(piece_id_col), placements, "inner"
    )
    packed = joined.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    )
    return PackingResult(
        packed.drop(piece_id_col, placement_col), union_all(certificates)
    )


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    Lengths that fit in one sequence still fit after applying a dual feasible function, so the transformed total
    yields a valid bound. The functions used here round lengths within a margin of 0 or ``capacity`` to those
    endpoints, and round the rest down with a step function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    upper_cutoffs = capacity + 1 - margins
    num_rounded_up = len(lengths) - lengths_to_offsets(counts)[upper_cutoffs]

    def compute_bound(values: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(counts * values)
        return int(
            (
                num_rounded_up
                - (prefix_sums[margins] - prefix_sums[upper_cutoffs]) // scaled_capacity
            ).max()
        )

    best = compute_bound(sizes, capacity)
    for steps in range(1, _MAX_DUAL_FEASIBLE_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder == 0, steps * sizes, quotient * capacity),
                steps * capacity,
            ),
        )
    return best


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset. A bin (sequence) is identified by the index of its first piece."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0  # Bit r is set if some bin has space for exactly r more tokens.
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, piece_idx
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    columns = {
        name: pool[name].to_numpy()
        for name in ("piece_id", "length", "sequence_id", "offset", "pool")
    }
    lengths = columns["length"]
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(offsets == 0) < np.sum(columns["offset"] == 0):
        columns |= {"sequence_id": columns["piece_id"][bin_ids], "offset": offsets}
    sequence_ids, sequence_idx = np.unique(columns["sequence_id"], return_inverse=True)
    certificate = {
        "sequences": len(sequence_ids),
        "bound": lower_bound(lengths, capacity),
    }
    columns |= {name: np.full(len(pool), value) for name, value in certificate.items()}
    return pa.table(
        columns
        | {"fill": np.bincount(sequence_idx, lengths).astype(np.int64)[sequence_idx]}
    )
