"""Fuzzy matching of texts within an edit distance of two, without comparing all pairs.

Matching texts share a signature, which serves as a blocking key. For short texts, signatures come from deleting
up to two characters. Longer texts are split into five segments; two edits leave at least three unchanged and
only slightly shifted, so each signature covers three segments (based on Li et al., Pass-Join, 2011).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    levenshtein,
    struct,
    when,
    xxhash64,
)

from poolbuy.operators.frames import union_all
from poolbuy.sources.scratch import materialize_all

MAX_EDITS = 2

_MAX_SHORT_TEXT_LENGTH = 9
_SEGMENTS = 5


def find_nearest_texts(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Match each distinct ``kind`` and ``text`` in ``queries`` to same-kind ``reference`` rows within ``MAX_EDITS``.

    ``reference`` also needs an ``id``, and texts must be non-empty. Each matched query gets the nearest ``match_id``
    (lowest id on ties), its ``distance`` in code points, and the ``match_count`` of reference rows within the limit.
    """
    reference = reference.groupBy("kind", "text").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    queries, reference = materialize_all(
        queries.select("kind", "text").distinct(), reference
    )
    length = F.length("text")
    reference_signatures = _with_deletion_signatures(
        reference.filter(length <= _MAX_SHORT_TEXT_LENGTH)
    ).union(_with_segment_signatures(reference, reach=0))
    query_signatures = _with_deletion_signatures(
        queries.filter(length <= _MAX_SHORT_TEXT_LENGTH + MAX_EDITS)
    ).union(_with_segment_signatures(queries, MAX_EDITS))
    pairs = (
        query_signatures.join(
            reference_signatures.withColumnRenamed("text", "other"),
            ["kind", "signature"],
        )
        .withColumn("distance", levenshtein("text", "other", MAX_EDITS))
        .filter("distance >= 0")
        .drop("signature")
        .distinct()
    )

    # Texts of up to two characters trivially match each other, so count them in aggregate and pair only closer matches.
    is_trivial = length <= MAX_EDITS
    trivial_matches = reference.filter(is_trivial).groupBy("kind", length.alias("size"))
    trivial_matches = trivial_matches.agg(
        F.min("id").alias("id"), F.sum("rows").alias("rows")
    )
    matches = [
        pairs.withColumn(
            "rows",
            when(is_trivial & (F.length("other") <= MAX_EDITS), 0).otherwise(
                col("rows")
            ),
        ),
        queries.filter(is_trivial)
        .join(trivial_matches, "kind")
        .withColumn("distance", greatest(length, "size")),
    ]
    return (
        union_all(matches)
        .groupBy("kind", "text")
        .agg(
            F.min(struct("distance", "id")).alias("nearest"),
            F.sum("rows").alias("match_count"),
        )
        .selectExpr(
            "kind", "text", "nearest.id AS match_id", "nearest.distance", "match_count"
        )
    )


def _with_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Explode each row into one ``signature`` per non-empty variant of its text with up to two characters deleted."""
    first_deletion = "concat(left(text, i - 1), substring(text, i + 1))"
    second_deletion = "concat(left(once, j - 1), substring(once, j + 1))"
    variants = f"transform(sequence(1, length(text) + 1), i -> {first_deletion})"
    variants = f"flatten(transform({variants}, once -> transform(sequence(1, length(once) + 1), j -> {second_deletion})))"
    exploded = texts.withColumn(
        "variant", explode(array_distinct(expr(variants)))
    ).filter("variant <> ''")
    return exploded.select(*texts.columns, xxhash64("variant").alias("signature"))


def _with_segment_signatures(texts: DataFrame, reach: int) -> DataFrame:
    """Explode each row into the three-segment ``signature`` values needed to match long texts within ``reach`` edits.

    Each signature omits two segments. The prefix and suffix around them stay anchored to the ends of the text. The
    middle is shifted by edits in the first omitted segment; edits in the second explain the remaining length change.
    """
    offsets = range(-reach, reach + 1)
    layouts = ", ".join(
        f"({first}, {second}, {length_delta}, {shift})"
        for first, second in combinations(range(_SEGMENTS), 2)
        for length_delta in offsets
        for shift in (offsets if second > first + 1 else [0])
        if abs(shift) + abs(length_delta - shift) <= reach
    )

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * size div {_SEGMENTS})"

    middle = f"substring(text, {segment_start('first + 1')} + shift + 1, {segment_start('second')} - {segment_start('first + 1')})"
    signature_parts = f"left(text, {segment_start('first')}), {middle}, right(text, size - {segment_start('second + 1')})"
    return (
        texts.selectExpr(
            "*", f"inline(array({layouts})) AS (first, second, growth, shift)"
        )
        .withColumn("size", F.length("text") - col("growth"))
        .filter(col("size") > _MAX_SHORT_TEXT_LENGTH)
        .selectExpr(
            *texts.columns,
            f"xxhash64(size, first, second, {signature_parts}) AS signature",
        )
    )
