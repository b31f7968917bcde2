"""Incremental secret scanning of every file version, with a ledger that records completed scans.

Each version's content is a blob, addressed by its SHA-256 digest. The ledger is an append-only Parquet directory. Each
row is self-contained, recording which rule versions were run on a blob and what they found, so the ledger stays
consistent after interrupted or concurrent runs.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from labelgrove.errors import LabelgroveError
from labelgrove.functions.sql import column
from labelgrove.llm.batches import as_numpy, batch_udf, sanitize_utf8
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage, temporary_work
from labelgrove.sources import folders


@dataclass(frozen=True)
class Rule:
    """Reports the leftmost non-overlapping matches of ``pattern`` whose ``group`` is at least ``min_length`` long.

    The pattern must behave identically in RE2, which prefilters the texts, and in Python's ASCII mode, which finds the
    match offsets.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of all fields. Changing any field triggers a rescan for this rule only."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other credential types with published formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    # A bare header also matches and is then dropped for its empty group. This avoids rescanning a long run of "eyJ-".
    Rule(
        "jwt",
        r"\beyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})?",
        group=1,
    ),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

_FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, rule: string>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ``blob``, ``rules`` and ``findings`` of each recorded scan. A missing directory is an empty ledger."""
    paths = [ledger_dir] if folders.list_names(spark, ledger_dir) else []
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)


def scan_versions(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Update the ledger and return the ``keys`` and ``findings`` of every input row.

    ``keys`` identify a file version, such as its path and commit. Each finding has ``kind``, ``start`` and ``end``
    (zero-based code point offsets, end exclusive). Findings are sorted by start, then by rule order. Only (blob, rule
    version) pairs missing from the ledger are scanned, each using one file version that contains the blob. Null keys
    are valid, and duplicate input rows are preserved in the output.
    """
    if not rules or "findings" in keys:
        raise LabelgroveError(
            "a scan needs at least one rule, and no key may be called findings"
        )
    spark = versions.sparkSession
    version_key = struct(*map(column, keys))
    digest = unhex(sha2(sanitize_utf8(text), 256))
    hashed = versions.select(
        version_key.alias("place"),
        digest.alias("blob"),
        sanitize_utf8(text).alias("text"),
    )
    blob_index = stage(hashed.drop("text"))
    with temporary_work():
        pending = stage(
            _find_pending_scans(blob_index, read_ledger(spark, ledger_dir), rules)
        )
        if not pending.isEmpty():
            blob_texts = hashed.select(
                xxhash64("place").alias("holder"), "blob", "text"
            )
            _scan_blobs(
                lookup_join(blob_texts, pending, ["holder", "blob"], "inner"), rules
            ).write.parquet(ledger_dir, mode="append")

    findings = stage(_current_findings(read_ledger(spark, ledger_dir), rules))
    return lookup_join(blob_index, findings, ["blob"]).select(
        "place.*", coalesce("findings", array()).alias("findings")
    )


def _find_pending_scans(
    blob_index: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs to scan, each with a source version (``holder``) and a 0/1 mask of pending rules (``owed``)."""
    pending_flags = [
        when(bool_or(array_contains("rules", rule.version)), "0").otherwise("1")
        for rule in rules
    ]
    return (
        blob_index.select("blob", xxhash64("place").alias("holder"))
        .unionByName(ledger.select("blob", "rules"), allowMissingColumns=True)
        .groupBy("blob")
        .agg(F.min("holder").alias("holder"), concat(*pending_flags).alias("owed"))
        .where(col("holder").isNotNull() & col("owed").contains("1"))
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    scan_udf = batch_udf(
        partial(
            _match_rules, tuple(rules), to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))
        ),
        _FINDINGS_TYPE,
    )
    applied_rules = F.filter(
        lit([rule.version for rule in rules]),
        lambda _, index: substring("owed", index + 1, 1) == "1",
    )
    return blobs.select(
        "blob", applied_rules.alias("rules"), scan_udf("text", "owed").alias("findings")
    )


def _match_rules(
    rules: Sequence[Rule], result_type: pa.DataType, texts: pa.Array, owed: pa.Array
) -> pa.Array:
    findings = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(rules):
        rows = np.flatnonzero(
            as_numpy(
                pc.equal(pc.utf8_slice_codeunits(owed, rule_index, rule_index + 1), "1")
            )
        )
        pending_texts = texts if len(rows) == len(texts) else texts.take(rows)
        pattern, version = re.compile(rule.pattern, re.ASCII), rule.version
        for row in rows[
            as_numpy(pc.match_substring_regex(pending_texts, rule.pattern))
        ]:
            matches = pattern.finditer(texts[row].as_py())
            findings[row] += [
                (*m.span(), version)
                for m in matches
                if len(m[rule.group] or "") >= rule.min_length
            ]
    return pa.array(findings, result_type)


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the given rule versions. Other findings stay in the ledger but are ignored."""
    rule_rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])

    def format_finding(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return (
        ledger.select("blob", inline("findings"))
        .where(rule_rank > 0)
        .groupBy("blob")
        .agg(
            array_sort(
                collect_set(struct("start", rule_rank.alias("rank"), "end"))
            ).alias("findings")
        )
        .withColumn("findings", transform("findings", format_finding))
    )
