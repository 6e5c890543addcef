"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-points similarity join (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, so every bit string is within 1 bit of one: its home anchor. Each
fingerprint is replicated to every anchor within this covering radius plus the distance threshold, which includes
the home anchors of all its near duplicates. Each anchor's bucket compares its home fingerprints with all its members.

On full fingerprints, a threshold of 3 would need about 10,000 anchors each. They are instead split into enough
blocks that near duplicates differ by at most 1 bit in some block. A threshold of 3 then needs 16 anchors per half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
)

from poolbuy.llm import documents
from poolbuy.llm.blocks import (
    get_string_buffers,
    split_into_blocks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from poolbuy.llm.scratch import materialize_and_free
from poolbuy.llm.tiles import compare_in_buckets
from poolbuy.operators.components import connected_components
from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_SIZE = 16_384


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and SimHash ``fingerprint`` (a long).

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates. Shingles are
    ASCII-lowercased, space-joined word n-grams. A text shorter than ``shingle_words`` forms a single shingle.
    Null texts and texts without words get fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            fingerprints = _majority_bits(
                *_shingle_hashes(block["text"], shingle_words)
            )
            yield block.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = docs.select(documents.doc_id(), documents.text_hash(), documents.text())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def assign_anchor_buckets(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Explode each ``fingerprint`` into one row per anchor ``bucket``, flagging its home anchors with ``is_home``."""
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must lie between 0 and 15 bits.")
    n_blocks = max_distance // 2 + 1
    n_parity_bits = min((64 // n_blocks + 1).bit_length() - 1, 5)
    code_length = 2**n_parity_bits - 1

    # A word's syndrome is the XOR of the 1-based positions of its set bits. Flipping two bits whose
    # positions XOR to the syndrome zeroes it, producing a codeword. Position 0 means no flip.
    parity_masks = [
        sum(1 << bit for bit in range(code_length) if (bit + 1) >> parity_bit & 1)
        for parity_bit in range(n_parity_bits)
    ]
    syndrome_sql = " + ".join(
        f"(bit_count(word & {mask}L) & 1) * {2**parity_bit}"
        for parity_bit, mask in enumerate(parity_masks)
    )
    word_exprs = (
        f"shiftrightunsigned(fingerprint, {block * code_length}) & {2**code_length - 1}L"
        for block in range(n_blocks)
    )
    flip_mask_sql = "shiftright(shiftleft(1L, bit) ^ shiftleft(1L, bit ^ syndrome), 1)"
    return (
        fingerprints.selectExpr(
            "fingerprint",
            f"posexplode(array({', '.join(word_exprs)})) AS (block, word)",
        )
        .withColumn("syndrome", expr(syndrome_sql))
        .withColumn("bit", explode(sequence(lit(0), lit(code_length))))
        .filter("bit = 0 OR bit < (bit ^ syndrome)")
        .selectExpr(
            "fingerprint",
            f"(word ^ {flip_mask_sql}) * {n_blocks} + block AS bucket",
            "bit = 0 AS is_home",
        )
    )


def assign_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id``, the smallest id in each connected component, to the output of ``compute_fingerprints``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component`` is the smallest
    fingerprint in the component, and distinguishes components whose ids are all null. Fingerprints are deduplicated
    first and each bucket emits only enough edges to preserve connectivity, so large clusters never produce all pairs.
    """
    fingerprints = materialize_and_free(
        fingerprints.select("doc_id", "text_hash", "fingerprint")
    )
    bucketed = assign_anchor_buckets(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    candidate_buckets = (
        bucketed.groupBy("bucket")
        .agg(expr("count(*) > 1 AND any(is_home) AS is_meeting"))
        .filter("is_meeting")
    )
    candidates = materialize(
        bucketed.join(
            clear_partitioning(candidate_buckets, "bucket"), "bucket", "left_semi"
        )
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = compare_in_buckets(
        candidates.filter("is_home"),
        candidates,
        "fingerprint",
        tile_size,
        find_edges,
        "a long, b long",
    )

    components = connected_components(edges, "a", "b").select(
        col("node").alias("fingerprint"), "component"
    )
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return labelled.join(
        clear_partitioning(component_ids, "component"), "component"
    ).select(*fingerprints.columns, "component_id", "component")


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the full row with the smallest id per component. Null ids sort last, and duplicate rows are kept once."""
    grouped = clear_partitioning(
        assign_components(compute_fingerprints(docs, shingle_words), max_distance),
        "component",
    ).groupBy("component")
    representatives = grouped.agg(
        F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    )
    return documents.take(
        docs,
        representatives.select(
            "first.doc_id", "first.text_hash", lit(1).alias("copies")
        ),
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    words = split_words(pc.ascii_lower(texts))
    word_buffer, word_starts = get_string_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    word_counts = words.value_lengths().to_numpy()
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    byte_ranges = zip(
        word_starts[shingle_starts].data,
        (
            word_starts[shingle_starts + np.repeat(shingle_widths, shingle_counts)] - 1
        ).data,
    )
    data = word_buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (digest(data[start:end], HASH_SEED) for start, end in byte_ranges),
            "<u8",
            len(shingle_starts),
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Byte histograms use 1/8 the memory of counting bits."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(shingle_counts)), shingle_counts)
    bit_counts = [
        np.bincount(
            bin_offsets + byte_values, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _find_spanning_edges(
    at_home: pa.RecordBatch, visitors: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Return edges that connect fingerprints within ``max_distance``, at most as many as the tile has rows."""
    fingerprints = visitors["fingerprint"].to_numpy()
    roots = fingerprints.copy()
    sources = []
    targets = []
    for home_fingerprint in at_home["fingerprint"].to_pylist():
        matched_roots = np.unique(
            roots[
                np.bitwise_count((fingerprints ^ home_fingerprint).view(np.uint64))
                <= max_distance
            ]
        )
        sources += [home_fingerprint] * len(matched_roots)
        targets += matched_roots.tolist()
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
    return pa.record_batch(
        {"a": np.array(sources, np.int64), "b": np.array(targets, np.int64)}
    )
