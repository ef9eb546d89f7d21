"""Incremental secret scanning over file history, without rescanning the same content.

Each file version is a *blob* identified by the SHA-256 of its text, and each rule is versioned by a
hash of its definition. A ledger records the rule versions applied to each blob and their findings.
A run scans only the (blob, rule) pairs missing from the ledger: new content with all rules, and old
content with new or changed rules. Findings are then joined back to every path containing the blob.

The ledger stores offsets, never the secrets themselves. Everything runs in the JVM.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from loantrail.llm.expressions import let
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.operators.frames import aggregate
from loantrail.operators.skew import left_join_lookup
from loantrail.sources import files
from loantrail.sources.scratch import new_scratch_path
from loantrail.sources.tables import append

_FINDINGS_TYPE = "array<struct<rule_version: bigint, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = {
    "blob_id": "binary",
    "rule_versions": "array<bigint>",
    "findings": _FINDINGS_TYPE,
}


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must never match an empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a PEM key through its END line, or through its last base64 line if it is truncated.
_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = f"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL_PATTERN}"
_TRUNCATED_KEY_PATTERN = r"(?:\s++[A-Za-z0-9+/=]{16,}+)*+"

# Standard formats: PEM private keys, JSON web tokens, HTTP bearer tokens and credentials in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


class BlobLedger:
    """A Parquet scan log with one row per blob and run. Omit the path to start an empty ledger.

    Each row stores the applied rule versions together with their findings, so appends are safe to
    retry: the next run scans whatever a partial append missed, and duplicate rows have no effect.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def entries(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in _LEDGER_SCHEMA.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _LEDGER_SCHEMA.items())
        return self.spark.read.schema(schema).parquet(self.path)

    def per_blob(self, column: str) -> DataFrame:
        """Collect each blob's distinct ``rule_versions`` or ``findings``, if any, across runs."""
        items_df = self.entries().selectExpr("blob_id", f"explode({column}) AS item")
        return aggregate(items_df, ["blob_id"], **{column: "collect_set(item)"})

    def add(self, entries_df: DataFrame) -> None:
        append(entries_df.select(*_LEDGER_SCHEMA).write, self.path)


def scan_history(
    versions_df: DataFrame,
    ledger: BlobLedger,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return the secrets found, with one row per row of ``versions_df``.

    ``path_columns`` identify the source of a ``text``, for example repository, path and commit, and
    are returned in the ``path`` struct. ``blob_id`` is the content hash. ``secrets`` lists ``kind``,
    ``start`` and exclusive ``end`` in code points, sorted by start and then by position in
    ``rules``. Findings from earlier rule versions are not reported.

    Null text is treated as the empty blob. Rows with null or duplicate paths are preserved, and
    other columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "there must be at least one rule, and each of a kind of its own"
        )
    hashed_df = versions_df.select(
        struct(*path_columns).alias("path"),
        xxhash64(*path_columns).alias("holder"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn("blob_id", coalesce(unhex(sha2("text", 256)), lit(b"")))
    paths_df = materialise(hashed_df.drop("text"))

    with ScratchDirectory(versions_df.sparkSession) as scratch:
        pending_df = scratch.table(_find_pending_blobs(paths_df, ledger, rules))
        if not pending_df.isEmpty():
            # Joining on one path hash (holder) per blob selects a single copy and avoids skew from
            # heavily duplicated texts. Spark knows the stored table's size, so it can broadcast a
            # small increment without shuffling any text.
            findings_df = _scan_blobs(
                hashed_df.join(pending_df, ["blob_id", "holder"]), rules
            )
            entries_df = pending_df.join(findings_df, "blob_id", "left")
            ledger.add(
                entries_df.withColumn("findings", expr("coalesce(findings, array())"))
            )

    path_findings_df = left_join_lookup(
        paths_df, ledger.per_blob("findings"), ["blob_id"]
    )
    return path_findings_df.select(
        "path",
        lower(F.hex("blob_id")).alias("blob_id"),
        _current(rules).alias("secrets"),
    )


def _build_rule_versions_array(rules: Sequence[SecretRule]) -> Column:
    return array(*(lit(rule.version).cast("long") for rule in rules))


def _find_pending_blobs(
    paths_df: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs to scan, each with one ``holder`` and its unapplied ``rule_versions``."""
    blobs_df = aggregate(paths_df, ["blob_id"], holder="min(holder)")
    scan_state_df = blobs_df.join(ledger.per_blob("rule_versions"), "blob_id", "left")
    missing_versions = array_except(
        _build_rule_versions_array(rules), expr("coalesce(rule_versions, array())")
    )
    return scan_state_df.withColumn("rule_versions", missing_versions).filter(
        "size(rule_versions) > 0"
    )


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending ``rule_versions`` and return the blobs that have ``findings``."""
    match_structs = flatten(
        array_compact(array(*map(_compute_match_gaps_and_lengths, rules)))
    )
    matches_df = blobs_df.select("blob_id", inline(match_structs)).distinct()
    running_window = (
        "PARTITION BY blob_id, rule_version ORDER BY match_no ROWS UNBOUNDED PRECEDING"
    )
    offsets_df = matches_df.selectExpr(
        "*", f"sum(gap + length) OVER ({running_window}) AS end"
    )
    return aggregate(
        offsets_df.filter("passes"),
        ["blob_id"],
        findings="collect_list(struct(rule_version, end - length AS start, end))",
    )


def _compute_match_gaps_and_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and of the gap before it.

    The result is null if the rule is not pending or has no matches. Spark SQL has no function for
    the offsets of all matches, but a running sum of these lengths gives them.
    """

    def extract_group(group_index: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group_index)

    def build_match_struct(parts: Column, match_index: Column) -> Column:
        return struct(
            lit(rule.version).cast("long").alias("rule_version"),
            match_index.alias("match_no"),
            length(parts["gap"]).alias("gap"),
            length(parts["match"]).alias("length"),
            (length(parts["value"]) >= rule.min_length).alias("passes"),
        )

    columns = {
        "gap": split("text", lit(rule.pattern)),
        "match": extract_group(0),
        "value": extract_group(rule.group),
    }
    arrays_struct = struct(*(values.alias(name) for name, values in columns.items()))
    zipped = let(
        arrays_struct, lambda arrays: arrays_zip(*(arrays[n].alias(n) for n in columns))
    )
    matches = F.filter(zipped, lambda parts: parts["match"].isNotNull())
    should_scan = array_contains("rule_versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(should_scan, transform(matches, build_match_struct))


def _current(rules: Sequence[SecretRule]) -> Column:
    """Filter ``findings`` to the given rules, sort by start and rule order, and label by kind."""
    kinds = array(*(lit(rule.kind) for rule in rules))

    def add_rule_rank(finding: Column) -> Column:
        rank = (
            array_position(_build_rule_versions_array(rules), finding["rule_version"])
            .cast("int")
            .alias("rank")
        )
        return struct(
            finding["start"].alias("start"), rank, finding["end"].alias("end")
        )

    def add_rule_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"]).alias("kind")
        return struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    ranked_findings = transform(expr("coalesce(findings, array())"), add_rule_rank)
    return transform(
        sort_array(F.filter(ranked_findings, lambda finding: finding["rank"] > 0)),
        add_rule_kind,
    )
