import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from poolbuy.llm import jobs, packing, pieces
from poolbuy.llm.segments import read_vocabulary


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return read_vocabulary(jobs.PACKING_VOCABULARY, tokenizer_folder)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_buffer(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_and_count_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def count_best_fit_sequences(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in residuals if free >= length), default=None)
        if best_fit is not None:
            residuals.remove(best_fit)
        residuals.append((best_fit or capacity) - length)
    return len(residuals)


def count_optimal_sequences(lengths, capacity, residuals=()):
    if not lengths:
        return len(residuals)
    first, *rest = lengths
    choices = [
        (*residuals[:i], free - first, *residuals[i + 1 :])
        for i, free in enumerate(residuals)
        if free >= first
    ]
    return min(
        count_optimal_sequences(rest, capacity, choice)
        for choice in [*choices, (*residuals, capacity - first)]
    )


def test_exchanging_pieces_between_pools_reduces_sequence_count(spark):
    lengths = np.random.RandomState(0).randint(15, 75, 3000)
    df = spark.createDataFrame(
        pa.table({"length": lengths, "piece_id": lengths, "offset": -lengths})
    )
    baseline, exchanged = (
        packing.pack(df, 100, pool_pieces=150, max_exchanges=limit) for limit in (0, 3)
    )
    rows = exchanged.pieces.collect()
    certificates = exchanged.certificates.collect()

    assert (
        sorted(row.piece_id for row in rows)
        == sorted(row.length for row in rows)
        == sorted(lengths)
    )
    count = validate_and_count_sequences(rows, 100)
    assert (
        packing.lower_bound(lengths, 100)
        <= count
        < validate_and_count_sequences(baseline.pieces.collect(), 100)
    )
    assert all(row.bound <= row.sequences for row in certificates)
    assert {
        row.bound == row.sequences for row in certificates if row.exchange == 0
    } == {True, False}


def test_lower_bound_is_valid_and_tighter_than_total_length_bound():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 7))]
        bound = packing.lower_bound(np.array(lengths), capacity)
        assert (
            -(-sum(lengths) // capacity)
            <= bound
            <= count_optimal_sequences(lengths, capacity)
        )
    assert packing.lower_bound(np.array([34] * 20), 100) == 10
    assert packing.lower_bound(np.array([80] * 6 + [25] * 4), 100) == 7


@pytest.mark.parametrize("length", ["NULL", "0", "11"])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack(spark.sql(f"SELECT int({length}) AS length"), 10)
