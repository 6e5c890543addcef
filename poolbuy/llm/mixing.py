"""Mix sources according to target weights using systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts. All
intervals are shifted by one random offset, and a document is sampled once per integer in its interval, so its copy
count is the floor or ceiling of the expected value. Sorting documents by size keeps each source's sampled word
count within one document's size of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from poolbuy.llm import documents
from poolbuy.operators.ordered import with_window_measures, sum_before
from poolbuy.sources.scratch import materialize

MAX_COPIES = 3

# Decimal prefix sums are exact, so the result does not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"
_SLICE_ROWS = 512


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in source code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("is_unnamed")).distinct()
    ranked = with_window_measures(
        sources, [], ["is_unnamed", "source"], place=sum_before(lit(1))
    )
    weight = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row needed for a mix with ``fraction`` times the word count of ``docs``.

    ``weights`` maps each ``source`` to a ``weight``. A source's ``target`` is capped at ``max_copies`` times its
    ``source_size``, and the excess is redistributed to the other sources by weight. The result also includes
    ``doc_id``, ``text_hash``, ``source`` and ``size`` in words.

    A null source forms its own group, and null text has size 0. Sources with no weight or no words get no copies.
    Duplicate rows are counted separately. The plan is deterministic for the same rows and ``seed``.
    """
    size = F.size(documents.extract_words(documents.text())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(documents.doc_id(), documents.text_hash(), "source", size)
    )
    targets = _compute_source_targets(doc_sizes, weights, fraction, max_copies)
    expected = least(
        zeroifnull(try_divide("target", "source_size")), lit(max_copies)
    ).cast(_COPIES_TYPE)
    with_targets = doc_sizes.join(
        targets, col("source").eqNullSafe(col("name"))
    ).withColumns(
        {"expected": expected, "lot": xxhash64("doc_id", "text_hash", lit(seed))}
    )
    cumulative = with_window_measures(
        with_targets,
        ["source"],
        ["size", "lot"],
        slice_rows=_SLICE_ROWS,
        before=sum_before(col("expected")),
    )
    offset = (pmod(xxhash64("source", lit(seed)), 10**9) / 10**9).cast(_COPIES_TYPE)
    start = col("before") + offset
    copies = (
        (floor(start + col("expected")) - floor(start)).cast("long").alias("copies")
    )
    return cumulative.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", copies
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as specified by ``plan``, preserving all columns, including ``doc_id``."""
    return documents.take(docs, plan, also_by=["source"])


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Return the ``name``, ``source_size`` and ``target`` word count of each source."""
    combined = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = combined.groupBy(col("source").alias("name")).agg(
        zeroifnull(F.sum("size")).alias("source_size"),
        greatest(F.max("weight"), lit(0.0)).alias("weight"),
    )
    sources = materialize(sources)

    # Water-filling: increase the rate (words per unit of weight) until no more sources reach their limit.
    limit = max_copies * col("source_size")
    weight = col("weight")
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (limit <= rate * weight)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "name", "source_size", least(limit, rate * weight).alias("target")
            )
        rate = max(
            rate, (fraction * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped
