"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labeling function that checks one quality signal and votes good, votes bad, or abstains.
Expectation-maximisation (EM) estimates each rule's accuracy from agreement across the corpus, without labeled
data. A document is kept if the accuracy-weighted votes make it more likely good than bad. Unlike requiring every
rule to pass, this prevents a single unreliable rule from rejecting a document that the other rules accept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from poolbuy.llm import documents
from poolbuy.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits applied regardless of the votes: minimum word count and maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The model is fitted on counts per vote combination, and there can be up to 3 ** MAX_RULES combinations.
MAX_RULES = 12

# Pseudo-count and accuracy of the prior for each rule and class. Smoothing stabilizes estimates on small corpora.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

# A plain word: letters and digits with inner apostrophes or hyphens, plus optional leading and trailing punctuation.
_PLAIN_WORD_PATTERN = r"""[("'\p{Pi}¿¡„]?+[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+[)"\p{Pf}“]?+[.,;:?!]?+[)"'\p{Pf}“]?+"""
_NON_PLAIN_WORD_START_PATTERN = rf"(?<!\S)(?!{_PLAIN_WORD_PATTERN}(?!\S))\S"


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes bad if SQL condition ``bad`` holds, else good if ``good`` holds, else abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.9 * n_words",
    ),
    Rule(
        "punctuation",
        bad="n_marks > 0.12 * word_chars",
        good="n_marks < 0.07 * word_chars",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 8 * n_words AND n_words > 0",
    ),
    Rule(
        "repeated_words",
        bad="n_repeat_words > 0.5 * n_words",
        good="n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines AND n_lines > 2",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 2 * sqrt(n_words) AND n_words > 20",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (``good_share``) and per-rule accuracies on good (``on_good``) and bad (``on_bad``) documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, vote_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit with EM on document counts per vote combination. Each bad vote halves the initial P(good)."""
        posteriors = {votes: 0.5 ** votes.count(BAD) for votes in vote_counts}
        for _ in range(_MAX_ITERATIONS):
            good_counts = {
                votes: count * posteriors[votes] for votes, count in vote_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in vote_counts.items()
            }
            good_share = (sum(good_counts.values()) + 1) / (
                sum(vote_counts.values()) + 2
            )
            model = cls(
                good_share,
                _estimate_rule_accuracies(good_counts, GOOD, n_rules),
                _estimate_rule_accuracies(bad_counts, BAD, n_rules),
            )

            prior, weights, prev_posteriors = model.prior(), model.weights(), posteriors
            log_odds = {
                votes: prior + sum(weight[vote] for weight, vote in zip(weights, votes))
                for votes in vote_counts
            }
            posteriors = {
                votes: 1 / (1 + math.exp(-logit)) for votes, logit in log_odds.items()
            }
            if all(
                abs(posteriors[votes] - prev_posteriors[votes]) < _TOLERANCE
                for votes in vote_counts
            ):
                break
        return model

    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> list[dict[int, float]]:
        """Return each rule's contribution to the log odds of good, by vote. Rules worse than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior())
        for rule_index, weight in enumerate(self.weights()):
            log_odds += lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[
                votes[rule_index] + 1
            ]
        return 1 / (1 + exp(-log_odds))


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and quality signals. All signals are 0 for null text.

    ``word_chars`` counts the code points in words. Of these, ``n_symbols`` counts any of ``#*$%&|<>`` and ``n_marks``
    any punctuation or symbol. A plain word is alphanumeric with ordinary punctuation. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts words in repeated trigrams.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = (
        docs.select(documents.doc_id(), documents.text_hash(), documents.text())
        .withColumn("words", documents.extract_words(text))
        .withColumn(
            "lines",
            F.filter(
                split(text, "\n"), lambda line: line.rlike(documents.WORD_PATTERN)
            ),
        )
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_words": size(words)
        - regexp_count(text, lit(_NON_PLAIN_WORD_START_PATTERN)),
        "n_marks": regexp_count(text, lit(r"[\p{P}\p{S}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    signal_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.withColumn("windows", _sorted_windows(words)).select(
        "doc_id", "text_hash", *signal_cols
    )


def fit(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on the output of ``compute_signals``."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    vote_counts = (
        signals.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    return LabelModel.fit(
        {tuple(votes): count for votes, count in sorted(vote_counts)}, len(rules)
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    model: LabelModel | None = None,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's signals, ``votes``, posterior ``quality`` and ``kept`` flag.

    A row is kept if it scores at least ``min_quality`` and is not ``base_failed`` (too short or too repetitive,
    which includes null and empty text). If ``model`` is omitted, one is fitted on ``docs``. Rows with null ids are
    preserved, and each duplicate row counts toward the fit and is scored separately.
    """
    signals = compute_signals(docs)
    if model is None:
        signals = materialize(signals)
        model = fit(signals, rules)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        signals.withColumns(
            {
                "base_failed": base_failed,
                "votes": array(*(rule.vote() for rule in rules)),
            }
        )
        .withColumn("quality", model.posterior(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as kept, with all their columns."""
    return documents.without(
        docs, score_quality(docs, rules, min_quality=min_quality).filter("NOT kept")
    )


def _estimate_rule_accuracies(
    expected_counts: Mapping[tuple[int, ...], float], label: int, n_rules: int
) -> tuple[float, ...]:
    """Return each rule's smoothed accuracy on class ``label``, given that class's expected counts per combination."""

    def estimate_accuracy(rule_index: int) -> float:
        correct_votes = sum(
            count
            for votes, count in expected_counts.items()
            if votes[rule_index] == label
        )
        total_votes = sum(
            count
            for votes, count in expected_counts.items()
            if votes[rule_index] != ABSTAIN
        )
        return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )

    return tuple(map(estimate_accuracy, range(n_rules)))


def _sorted_windows(words: Column) -> Column:
    """Return every word trigram (``window``) with its ``start``, sorted so that duplicates are adjacent."""
    n_windows = size(words) - 2
    windows = arrays_zip(
        *(F.slice(words, start, n_windows) for start in (1, 2, 3))
    ).alias("window")
    return when(
        n_windows > 1,
        sort_array(arrays_zip(windows, sequence(lit(1), n_windows).alias("start"))),
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                windows[index - lag]["start"] + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    indices = sequence(lit(1), size(windows) - 1)
    repeat_indices = F.filter(
        indices, lambda index: windows[index]["window"] == windows[index - 1]["window"]
    )
    return when(windows.isNull(), 0).otherwise(
        size(array_distinct(flatten(transform(repeat_indices, get_word_positions))))
    )
