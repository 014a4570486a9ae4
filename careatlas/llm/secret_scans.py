"""Incremental secret scanning across all versions of each text, using only built-in Spark functions.

Each text is identified by the SHA-256 of its content, and each rule by a digest of its definition. A ledger records
which rule versions each blob has been scanned with, and their findings. A run scans only the (blob, rule version)
pairs missing from the ledger, and joins all findings back to every path that references the blob. The ledger stores
offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.llm.columns import null_to_empty, unpack_rows
from careatlas.operators.joins import fits_broadcast, lookup_join
from careatlas.operators.rows import estimate_input_bytes
from careatlas.storage.scratch import materialize
from careatlas.storage.table import Table


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match whose capture ``group`` has fewer than ``min_length``
    characters is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that an edited rule is reapplied to all blobs."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8],
            "big",
            signed=True,
        )


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# The base rules, plus patterns for other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,24}KEY-----)?",
    ),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
    Rule(
        "service_token",
        r"(?:gh[opsur]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)

# A run counts as small if the size of its path list is below this fraction of the ledger's size.
SMALL_RUN_SHARE = 0.25

LEDGER_ENTRY_SCHEMA = "blob binary, versions array<bigint>, findings array<struct<version: bigint, start: bigint, end: bigint>>"


class BlobLedger:
    """The scan history, stored in the directory ``path``. Each run appends one load, committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per blob and run: the ``blob``, the rule ``versions`` applied, and their ``findings``."""
        if self._table.loads():
            return self._table.read()
        return (
            self._table.spark.range(0)
            .select(F.lit(None).cast(f"struct<{LEDGER_ENTRY_SCHEMA}>").alias("row"))
            .select("row.*")
        )

    def scan(
        self,
        texts: DataFrame,
        path_columns: Sequence[str],
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan ``texts`` and return each row's ``path_columns``, content hash (``blob``) and ``secrets``.

        The path columns identify the location of a ``text``, such as repository, commit and file. ``secrets`` lists
        ``(kind, start, end)`` in code points with an exclusive end, sorted by start and then by rule order.

        A null text is treated as empty, and long texts are never truncated. Every row is returned, including those
        with a null or duplicate path. Other columns are ignored, a path column with the name of an output column is
        overwritten, and empty input gives empty output. An interrupted run leaves the ledger unchanged.
        """
        if not rules:
            raise ValueError("A scan needs at least one rule")
        rules = list(dict.fromkeys(rules))
        contents = texts.select(
            F.struct(*path_columns).alias("row"), null_to_empty("text").alias("text")
        )
        hashed_df = contents.withColumn("blob", F.unhex(F.sha2("text", 256)))
        paths = materialize(hashed_df.drop("text"))

        pending_df = materialize(self._unseen(paths, rules))
        if not pending_df.isEmpty():
            # Scan only one path per blob. Its hash is part of the join key, so duplicate blobs do not cause skew.
            keyed_texts = hashed_df.select(
                "blob", F.xxhash64("row").alias("holder"), "text"
            )
            self._table.write(
                _scan_blobs(keyed_texts.join(pending_df, ["blob", "holder"]), rules)
            )

        joined_df = lookup_join(
            paths,
            materialize(self._secrets(paths, rules)),
            ["blob"],
            "left",
            spread_by=["row"],
        )
        result_df = joined_df.selectExpr(
            "row", "lower(hex(blob)) AS blob", "coalesce(secrets, array()) AS secrets"
        )
        return unpack_rows(result_df, "blob", "secrets")

    def _entries_for(self, paths: DataFrame) -> DataFrame:
        """Return the ledger entries, filtered to the blobs in ``paths`` on a small run to avoid shuffling them all."""
        entries = self.entries()
        if fits_broadcast(paths) and estimate_input_bytes(
            paths
        ) < SMALL_RUN_SHARE * estimate_input_bytes(entries):
            return entries.join(
                F.broadcast(paths.select("blob").distinct()), "blob", "left_semi"
            )
        return entries

    def _unseen(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs with unapplied rule ``versions``, each with the hash of one of its paths as ``holder``."""
        blobs = paths.groupBy("blob").agg(F.min(F.xxhash64("row")).alias("holder"))
        scanned_df = (
            self._entries_for(paths)
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("versions")).alias("seen"))
        )
        missing_versions = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        ).alias("versions")
        return (
            blobs.join(scanned_df, "blob", "left")
            .select("blob", "holder", missing_versions)
            .filter("size(versions) > 0")
        )

    def _secrets(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``secrets`` of each blob that has findings under the current rules."""
        findings = self._entries_for(paths).select("blob", F.inline("findings"))
        current_findings = findings.withColumn(
            "rule", F.array_position(_rule_versions(rules), F.col("version"))
        ).filter("rule > 0")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
        kinds = F.lit([rule.kind for rule in rules])

        def label_span(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"].cast("int"))
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return current_findings.groupBy("blob").agg(
            F.transform(sorted_spans, label_span).alias("secrets")
        )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _rule_matches(rule: Rule) -> Column:
    """Return the preceding ``gap``, the ``length`` and a ``valid`` flag for each match of a pending rule."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)

    def describe_match(gap: Column, match: Column) -> Column:
        captured_text = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        is_valid = F.length(captured_text) >= rule.min_length
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            is_valid.alias("valid"),
        )

    needs_scan = F.array_contains("versions", rule.version) & F.regexp_like(
        "text", pattern
    )
    match_details = F.when(
        needs_scan, F.zip_with(F.split("text", pattern), matches, describe_match)
    )
    return F.struct(
        F.lit(rule.version).cast("bigint").alias("version"),
        match_details.alias("matches"),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob and return its ledger entry. Entries derive from the scan, so an unscanned text never gets one.

    Spark returns the matches and the gaps between them, but no offsets. These are computed as a running sum of the
    lengths, which stays linear even for a text with a million matches.
    """
    matched_rules = F.filter(
        F.array(*map(_rule_matches, rules)),
        lambda result: result["matches"].isNotNull(),
    )
    rule_results = blobs.select("blob", "versions", F.inline_outer(matched_rules))
    matches = rule_results.select(
        "blob",
        "versions",
        "version",
        F.posexplode_outer("matches").alias("number", "match"),
    )
    running_window = (
        Window.partitionBy("blob", "version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = matches.distinct().withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    )
    finding = F.struct(
        "version", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("match.valid"), finding))
    return offsets_df.groupBy("blob", "versions").agg(findings.alias("findings"))
