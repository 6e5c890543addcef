"""Exact substring deduplication: find passages that also occur in an earlier document, using seed-and-extend.

1. Winnowing (Schleimer et al., 2003) assigns each window of ``min_words`` an anchor: its n-gram with the smallest
   hash. Identical windows get the same anchor at the same offset, and adjacent windows usually share an anchor.
2. Occurrences are grouped by anchor. Anchors found in multiple documents become seeds, and context words are
   fetched only for those.
3. Each seed is extended left and right, word by word, against the earliest seed with the same anchor. Windows
   not covered by that match may still occur in another document, so they are matched against each other within
   the slice. An extra shuffle is needed only if their anchor's seeds span multiple slices.
4. Matches of at least ``min_words`` are merged into maximal repeats.

Hashes are used only to select seeds. The words themselves are compared, so the result is exact, and no step
generates all pairs of documents that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    expr,
    first,
    flatten,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from poolbuy.llm import documents
from poolbuy.llm.blocks import split_into_blocks, concat_ranges, split_words
from poolbuy.llm.scratch import materialize_and_free
from poolbuy.llm.spans import slices_outside_spans, merge_spans
from poolbuy.operators.frames import clear_partitioning

MIN_WORDS = 13
ANCHOR_WORDS = 5

# Anchors with more seeds are split into slices of about this size, each extended against its own earliest seed.
SLICE_SEEDS = 256

# Approximate slices per salted key (lane) of a hot anchor, and rows sampled per lane to detect hot anchors.
_SLICES_PER_SALT = 4
_SAMPLES_PER_SALT = 8

# Cap the sample at the number of anchors in this many average texts, regardless of corpus size.
_SAMPLED_TEXTS = 4096

# Seeds are co-located if their anchors first occur in the same range of this many words.
_STRETCH_WORDS = 128

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    seeds_per_slice: int = SLICE_SEEDS,
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and repeated ``spans`` (word offsets) of each document with repeats.

    A word is part of a repeat if it lies in a window of ``min_words`` that also occurs in a document with a smaller
    id. Repetition only within a document, or between rows with the same id, does not count. Rows with a null id or
    text are ignored. ``anchor_words`` and ``seeds_per_slice`` affect performance only.
    """
    anchor_words = min(anchor_words, min_words)
    texts = docs.select(
        documents.doc_id(), documents.text_hash(), documents.text()
    ).filter("doc_id IS NOT NULL")
    anchors = _salt_hot_anchors(
        _extract_anchors(texts, min_words, anchor_words),
        texts.count(),
        _SLICES_PER_SALT * seeds_per_slice,
    )
    seeds = materialize_and_free(_build_seeds(anchors, seeds_per_slice))
    extended = _extend(
        _with_context_words(seeds, texts, anchor_words), min_words, anchor_words
    )
    matches = materialize_and_free(_match_within_slices(extended, min_words))
    repeats = matches.filter("passage IS NULL").drop("passage")
    return merge_spans(
        repeats.unionByName(_match_unresolved_windows(matches)), *_DOCUMENT_KEY
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (remaining words, space-joined).

    Existing columns with these names are overwritten. Null text counts as zero words.
    """
    spans_by_document = repeats.select(struct(*_DOCUMENT_KEY), "spans")
    joined, spans_col = documents.join_value_column(
        docs, struct(documents.doc_id(), documents.text_hash()), spans_by_document
    )
    words_col = documents.get_unused_column_name(joined, "words")
    spans = col(spans_col)
    remaining_words = when(spans.isNull(), col(words_col)).otherwise(
        flatten(slices_outside_spans(col(words_col), spans))
    )
    n_removed = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    output_cols = {
        "n_words": size(words_col).cast("long"),
        "n_removed": zeroifnull(n_removed),
        "kept_text": concat_ws(" ", remaining_words),
    }
    return (
        joined.withColumn(words_col, documents.extract_words(documents.text()))
        .withColumns(output_cols)
        .drop(words_col, spans_col)
    )


def _extract_anchors(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each ``anchor``, its ``position``, and how many words its windows cover ``before`` and ``after`` it."""

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = split_words(block["text"])
            offsets = words.offsets.to_numpy()
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - min_words + 1, 0)
            )
            if not len(window_starts):
                continue
            hashes = _hash_ngrams(words.values, anchor_words)
            minimizer_positions = (
                window_starts
                + sliding_window_view(hashes, min_words - anchor_words + 1).argmin(
                    axis=1
                )[window_starts]
            )
            first_windows = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
            positions = minimizer_positions[first_windows]
            last_windows = np.append(first_windows[1:], len(window_starts)) - 1
            row_indices = np.searchsorted(offsets, positions, side="right") - 1
            yield pa.record_batch(
                {
                    **{name: block[name].take(row_indices) for name in _DOCUMENT_KEY},
                    "anchor": hashes[positions].view(np.int64),
                    "position": (positions - offsets[row_indices]).astype(np.int32),
                    "before": (positions - window_starts[first_windows]).astype(
                        np.int32
                    ),
                    "after": (
                        window_starts[last_windows]
                        + min_words
                        - positions
                        - anchor_words
                    ).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        winnow,
        "doc_id long, text_hash long, anchor long, position int, before int, after int",
    )


def _hash_ngrams(words: pa.Array, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    dict_array = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, dict_array.dictionary.to_numpy(False)), np.uint64
    )[dict_array.indices]
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _salt_hot_anchors(anchors: DataFrame, n_texts: int, lane_rows: int) -> DataFrame:
    """Replace each anchor hash with a ``lane`` key, salting hot anchors (``is_crowded``) across multiple lanes.

    Hot anchors are estimated by sampling, which affects only task skew. The sampling rate drops as the corpus
    grows, so the size of the broadcast table stays bounded.
    """
    stride = max(1, lane_rows // _SAMPLES_PER_SALT, n_texts // _SAMPLED_TEXTS)
    hot_anchors = (
        anchors.filter(pmod(xxhash64("doc_id", "position"), lit(stride)) == 0)
        .groupBy("anchor")
        .agg(
            count("*").alias("probes"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter(col("is_shared") & (col("probes") > _SAMPLES_PER_SALT))
        .select("anchor", ceil(col("probes") * stride / lane_rows).alias("lanes"))
    )
    is_hot = isnotnull("lanes")
    salted_key = when(
        is_hot, xxhash64("anchor", pmod(F.hash("doc_id"), "lanes"))
    ).otherwise(col("anchor"))
    return anchors.join(broadcast(hot_anchors), "anchor", "left").select(
        *_DOCUMENT_KEY,
        is_hot.alias("is_crowded"),
        salted_key.alias("lane"),
        "position",
        "before",
        "after",
    )


def _build_seeds(anchors: DataFrame, seeds_per_slice: int) -> DataFrame:
    """Return each document's sorted ``seeds`` with their ``slice``. ``is_sliced`` anchors may span multiple slices.

    The slice key is derived from the anchor's first occurrence. Seeds along a repeated passage are therefore adjacent
    in the same partition, where shuffle compression removes the redundancy in their overlapping context words.
    """
    ordered_window = Window.partitionBy("lane").orderBy("doc_id", "position")
    lane_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_lane_stats = anchors.withColumns(
        {
            "earliest": F.min("doc_id").over(lane_window),
            "latest": F.max("doc_id").over(lane_window),
            "stretch": floor(first("position").over(lane_window) / _STRETCH_WORDS),
            "slices": ceil(count("*").over(lane_window) / seeds_per_slice),
        }
    )
    seed = struct(
        "position",
        "before",
        "after",
        F.hash("earliest", "stretch", pmod(xxhash64("doc_id"), "slices")).alias(
            "slice"
        ),
        expr("is_crowded OR slices > 1").alias("is_sliced"),
    )
    shared_anchors = with_lane_stats.filter("is_crowded OR earliest < latest")
    return shared_anchors.groupBy(_DOCUMENT_KEY).agg(
        sort_array(collect_set(seed)).alias("seeds")
    )


def _with_context_words(
    seeds: DataFrame, texts: DataFrame, anchor_words: int
) -> DataFrame:
    """Return one row per seed, with its anchor words and surrounding context as ``passage``."""

    def add_passage(seed: Column) -> Column:
        start = seed["position"] - seed["before"]
        length = seed["before"] + anchor_words + seed["after"]
        return seed.withField(
            "passage", concat_ws(" ", F.slice("words", start + 1, length))
        )

    texts_with_seeds = texts.join(seeds, _DOCUMENT_KEY).withColumn(
        "words", documents.extract_words(col("text"))
    )
    return texts_with_seeds.select(
        *_DOCUMENT_KEY, inline(transform("seeds", add_passage))
    )


def _extend(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Extend each seed against its anchor's earliest seed in the slice, returning ``start``, ``end`` and ``is_repeat``.

    A seed with windows outside its match keeps its words in ``leftover``, starting at ``leftover_start``. If an anchor
    spans multiple slices, the earliest seed of one may repeat that of another, so all its windows stay unmatched.
    """
    # Set the partition count explicitly: AQE would coalesce by compressed size, a poor proxy for task memory here.
    # Use twice the configured count because each task also sorts its unmatched windows.
    repartitioned = seeds.repartition(
        2 * int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions")), "slice"
    )
    split_passages = repartitioned.selectExpr(
        "* EXCEPT (passage)",
        "substring_index(passage, ' ', before) AS left",
        f"substring_index(substring_index(passage, ' ', before + {anchor_words}), ' ', -{anchor_words}) AS core",
        "substring_index(passage, ' ', -after) AS right",
    )
    running_window = (
        Window.partitionBy("slice", "core")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    paired = split_passages.withColumns(
        {
            f"first_{name}": first(name).over(running_window)
            for name in ("doc_id", "left", "right")
        }
    )

    def count_matching_words(side: str, length_col: str) -> Column:
        contexts = [split(name, " ") for name in (side, f"first_{side}")]
        outward_contexts = map(reverse, contexts) if side == "left" else contexts
        common_prefix_length = (
            array_position(
                zip_with(
                    *outward_contexts, lambda word, ref_word: word.eqNullSafe(ref_word)
                ),
                False,
            )
            - 1
        )
        return when(col(side) == col(f"first_{side}"), col(length_col)).otherwise(
            common_prefix_length.cast("int")
        )

    position = col("position")
    is_later_doc = col("first_doc_id") < col("doc_id")
    should_extend = is_later_doc | ~col("is_sliced")
    matched = paired.withColumns(
        {
            "start": position
            - when(should_extend, count_matching_words("left", "before")).otherwise(0),
            "end": position
            + when(
                should_extend, anchor_words + count_matching_words("right", "after")
            ).otherwise(0),
        }
    )
    match_length = col("end") - col("start")
    is_partial_match = match_length < col("before") + anchor_words + col("after")
    return matched.select(
        *_DOCUMENT_KEY,
        "slice",
        "is_sliced",
        "start",
        "end",
        (is_later_doc & (match_length >= min_words)).alias("is_repeat"),
        (position - col("before")).alias("leftover_start"),
        when(is_partial_match, trim(concat_ws(" ", "left", "core", "right"))).alias(
            "leftover"
        ),
    )


def _match_within_slices(matches: DataFrame, min_words: int) -> DataFrame:
    """Return repeats confirmed within each slice (null ``passage``) and unresolved windows (non-null ``passage``).

    Identical windows share an anchor, so only windows of a sliced anchor can have a duplicate in another slice.
    """
    # Explode each seed into one row per unmatched window, plus a row with a null shift for the match itself.
    shifts = array_append(
        sequence(lit(0), array_size("words") - min_words), lit(None).cast("int")
    )
    start = col("leftover_start") + col("shift")
    is_outside_match = (start < col("start")) | (start + min_words > col("end"))
    candidates = (
        matches.withColumn("words", split("leftover", " "))
        .withColumn("shift", explode_outer(shifts))
        .filter(coalesce(is_outside_match, "is_repeat"))
        .select(
            *_DOCUMENT_KEY,
            "slice",
            "is_sliced",
            coalesce(start, "start").alias("start"),
            coalesce(start + min_words, "end").alias("end"),
            array_join(F.slice("words", col("shift") + 1, min_words), " ").alias(
                "passage"
            ),
        )
    )
    earliest_doc_id = first("doc_id").over(
        Window.partitionBy("slice", "passage").orderBy(*_DOCUMENT_KEY, "start")
    )
    merged = _merge_adjacent_spans(
        candidates.withColumn("is_earliest", earliest_doc_id == col("doc_id"))
    )
    classified = merged.withColumn("passage", when(col("is_earliest"), col("passage")))
    return classified.filter("passage IS NULL OR is_sliced").select(
        *_DOCUMENT_KEY, "start", "end", "passage"
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge a document's adjacent or overlapping ``spans`` with the same slice and passage, which resolve identically.

    Spans are never nested, because each window of a text belongs to exactly one seed.
    """
    ordered_window = Window.partitionBy("slice", "passage", *_DOCUMENT_KEY).orderBy(
        "start"
    )
    run_start = when(
        lag("end", 1, -1).over(ordered_window) < col("start"), col("start")
    )
    merges_with_next = lead("start").over(ordered_window) <= col("end")
    marked = spans.withColumns({"opening": run_start, "goes_on": merges_with_next})
    return marked.withColumn("start", F.max("opening").over(ordered_window)).filter(
        "goes_on IS NOT TRUE"
    )


def _match_unresolved_windows(matches: DataFrame) -> DataFrame:
    """Return unresolved windows that occur in an earlier document. Their earliest occurrence is also unresolved."""
    unresolved = matches.filter("passage IS NOT NULL")
    doc_id_ranges = unresolved.groupBy("passage").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    repeats = unresolved.join(
        clear_partitioning(doc_id_ranges.filter("earliest < latest"), "passage"),
        "passage",
    ).filter("earliest < doc_id")
    return repeats.select(*_DOCUMENT_KEY, "start", "end")
