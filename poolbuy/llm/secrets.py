"""Incremental secret scanning, with a ledger that prevents rescanning a text with the same rule.

Each version of a file or document is a blob identified by the SHA-256 of its text, and each rule is versioned by a
hash of its definition. The ledger is a store that records which rule versions have scanned each blob, along with
their findings. A scan processes only new (blob, rule version) pairs, then joins the findings to every path of each
blob. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from poolbuy.llm import documents
from poolbuy.llm.spans import slices_outside_spans, merge_spans
from poolbuy.operators.frames import clear_partitioning
from poolbuy.sources.scratch import materialize, materialize_with_metrics
from poolbuy.sources.store import Store

SCANNED_BLOBS_TABLE = "scanned_blobs"
FINDINGS_TABLE = "blob_findings"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A Java regular expression whose capture ``group`` holds the secret and must end where the match ends.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` characters are ignored.
    A finding spans the secret, or the whole match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        spans_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private key bodies, JSON Web Tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]+)",
        group=1,
        min_length=32,
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)


def scan(
    versions: DataFrame,
    path_cols: Sequence[str],
    ledger: Store,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` of ``versions``, update ``ledger``, and return the findings for each row.

    ``path_cols`` identify the source of a version. The result has these in a ``path`` struct, followed by ``blob_id``
    and ``findings``: structs of ``kind``, ``start``, ``end`` and ``secret_start`` (code point offsets), sorted by start
    and then rule order. Null text is treated as an empty blob. Null paths and duplicate rows are preserved.
    """
    blobs = versions.select(
        struct(*path_cols).alias("path"), blob_id(), documents.text()
    )
    paths = materialize(blobs.drop("text"))
    unscanned, metrics = materialize_with_metrics(
        _find_unscanned_blobs(paths, ledger, rules), count=count("*")
    )
    if (
        metrics["count"]
        or FINDINGS_TABLE not in ledger
        or "secret_start" not in ledger.read(FINDINGS_TABLE).columns
    ):
        texts = blobs.withColumn("reader", xxhash64("path")).join(
            unscanned, ["blob_id", "reader"]
        )
        new_rows_by_table = {
            SCANNED_BLOBS_TABLE: unscanned.drop("reader"),
            FINDINGS_TABLE: _find(texts, rules),
        }
        ledger.publish(
            {
                table: ledger.stage_append(table, rows)
                for table, rows in new_rows_by_table.items()
            }
        )

    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    span = struct("kind", "start", "end", "secret_start").alias("span")
    sorted_findings = sort_array(collect_list(struct("start", rule_position, span)))
    findings = (
        ledger.read(FINDINGS_TABLE)
        .filter(rule_position > 0)
        .groupBy("blob_id")
        .agg(sorted_findings["span"].alias("findings"))
    )
    joined = paths.join(clear_partitioning(findings, "blob_id"), "blob_id", "left")
    return joined.select(
        "path", "blob_id", coalesce("findings", array()).alias("findings")
    )


def redact(
    docs: DataFrame, scan_results: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return all rows of ``docs``, replacing the secrets that ``scan`` found in ``text`` with ``placeholder``.

    Adjacent or overlapping secrets share one placeholder. Other texts, including nulls, and other columns are unchanged.
    """
    findings = clear_partitioning(scan_results, "blob_id").select(
        "blob_id", inline("findings")
    )
    secret_spans = findings.select(
        "blob_id", col("secret_start").alias("start"), "end"
    ).distinct()
    merged_spans = documents.broadcast_if_small(
        merge_spans(secret_spans, "blob_id"), F.sum(size("spans"))
    )
    joined, spans_col = documents.join_value_column(docs, blob_id(), merged_spans)
    characters = split(documents.text(), "")
    parts = transform(
        slices_outside_spans(characters, col(spans_col)),
        lambda part: concat_ws("", part),
    )
    redacted = when(isnull(spans_col), col("text")).otherwise(
        concat_ws(placeholder, parts)
    )
    return joined.withColumn("text", redacted).drop(spans_col)


def blob_id() -> Column:
    return unhex(sha2(documents.text(), 256)).alias("blob_id")


def _find_unscanned_blobs(
    paths: DataFrame, ledger: Store, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs with pending ``rule_versions``, each with the hash of one path to read it from (``reader``)."""
    blobs = paths.groupBy("blob_id").agg(F.min(xxhash64("path")).alias("reader"))
    pending_versions = lit([rule.version for rule in rules])
    if SCANNED_BLOBS_TABLE in ledger:
        scanned = (
            ledger.read(SCANNED_BLOBS_TABLE)
            .groupBy("blob_id")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        blobs = blobs.join(scanned, "blob_id", "left")
        pending_versions = array_except(pending_versions, coalesce("seen", array()))
    return blobs.select(
        "blob_id", "reader", pending_versions.alias("rule_versions")
    ).filter("size(rule_versions) > 0")


def _find(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per finding. Spark exposes no match offsets, so use a running sum of gap and match lengths."""

    def extract_matches(rule: Rule) -> Column:
        pattern = lit(rule.pattern)
        parts = arrays_zip(
            split("text", pattern).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("whole"),
            regexp_extract_all("text", pattern, rule.group).alias("secret"),
        )
        matches = transform(
            parts,
            lambda part, index: struct(
                lit(rule.version).alias("rule_version"),
                lit(rule.kind).alias("kind"),
                index.alias("place"),
                (length(part["gap"]) + length(part["whole"])).alias("advance"),
                when(
                    length(part["secret"]) >= rule.min_length, length(part["secret"])
                ).alias("length"),
                length(part["whole" if rule.spans_match else "secret"]).alias(
                    "span_length"
                ),
            ),
        )
        rule_applies = array_contains("rule_versions", rule.version) & col(
            "text"
        ).rlike(rule.pattern)
        return when(rule_applies, matches).otherwise(array())

    matches = texts.select(
        "blob_id", inline(concat(*map(extract_matches, rules)))
    ).distinct()
    end = (
        F.sum("advance")
        .over(Window.partitionBy("blob_id", "rule_version").orderBy("place"))
        .cast("int")
    )
    findings = matches.withColumn("end", end).filter("length IS NOT NULL")
    start = col("end") - col("span_length")
    secret_start = col("end") - col("length")
    offset_cols = (start.alias("start"), "end", secret_start.alias("secret_start"))
    return findings.select("blob_id", "rule_version", "kind", *offset_cols)
