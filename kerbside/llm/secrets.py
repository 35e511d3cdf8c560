"""Incremental secret scanning across every version of every file.

Each distinct text is a *blob*, identified by its SHA-256, and a rule's *version* is a hash of its
definition. A ledger records which rule versions each blob has been scanned with, and the findings.
A scan processes only the (blob, version) pairs missing from the ledger: new content against all
rules, and previously scanned content against new or changed rules.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from kerbside.functions.names import column, quoted
from kerbside.llm.frames import LOW_DISK_USAGE_CONF, store, text_or_empty, row_struct
from kerbside.operators.joins import lookup_join
from kerbside.session import preferring
from kerbside.sources.files import Location

REDACTION_MARKER = "[REDACTED]"

_FINDINGS_TYPE = "array<struct<version string, start int, end int, secret_start int, secret_end int>>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A Python regex whose capture ``group`` is a secret of at least ``min_length`` characters.

    Matches are leftmost and non-overlapping; a match rejected as too short still consumes its
    input. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that changing the rule invalidates its old findings."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, secret_start, secret_end)`` as end-exclusive code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield *match.span(), *match.span(self.group)


# Generic patterns that commonly indicate a secret.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Secrets in published formats: PEM keys, JSON web tokens, URL passwords and service tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)@", group=1, min_length=4
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{16,}"),
)

RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class SecretLedger:
    """A Parquet directory of scan results. Stores hashes and offsets, never the secrets.

    The ledger is append-only and its rows are independent, so it stays correct after interrupted,
    repeated or concurrent scans.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = RULES

    def scan(
        self,
        history: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return each input row's ``key_cols``, such as path and revision, and its ``findings``.

        A finding has the rule's ``kind``, the match's ``start`` and ``end``, and ``secret_start``
        and ``secret_end``. Findings are ordered by start, then by rule; null or empty text has
        none. Keys are passed through, so they may be null or duplicated. Other columns are ignored.
        """
        self.update(history, text_col)
        hashed_df = history.select(
            struct(*map(column, key_cols)).alias("row"), _content_hash(text_col)
        )
        joined_df = lookup_join(hashed_df, self._findings(), ["blob"], "left")
        return joined_df.select(
            "row.*", coalesce("findings", array()).alias("findings")
        )

    def redact(
        self, docs: DataFrame, text_col: str = "text", marker: str = REDACTION_MARKER
    ) -> DataFrame:
        """Replace secrets with ``marker``, merging overlapping spans.

        All rows and columns are preserved. Null text and text without findings are unchanged.
        """

        @arrow_udf("string")
        def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [_redact_text(*pair, marker) for pair in pairs], pa.string()
            )

        self.update(docs, text_col)
        joined_df = lookup_join(
            docs.select(row_struct(), _content_hash(text_col)),
            self._findings(),
            ["blob"],
            "left",
        )
        original_text = col("row")[text_col]
        text_to_redact = when(
            col("findings").isNotNull(), make_valid_utf8(original_text)
        )
        redacted_text = coalesce(
            redact_batch(text_to_redact, "findings"), original_text
        )
        return joined_df.withColumn(
            "row", col("row").withField(quoted(text_col), redacted_text)
        ).select("row.*")

    def update(self, history: DataFrame, text_col: str = "text") -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
        rules_by_version = {rule.version: rule for rule in self.rules}

        @arrow_udf(_FINDINGS_TYPE)
        def find_secrets(texts: pa.Array, pending_versions: pa.Array) -> pa.Array:
            findings = [
                [
                    (version, *span)
                    for version in versions
                    for span in rules_by_version[version].spans(content)
                ]
                for content, versions in zip(
                    texts.to_pylist(), pending_versions.to_pylist()
                )
            ]
            offset_fields = [
                (name, pa.int32())
                for name in ("start", "end", "secret_start", "secret_end")
            ]
            return pa.array(
                findings,
                pa.list_(pa.struct([("version", pa.string()), *offset_fields])),
            )

        current_versions = lit(list(rules_by_version)).cast("array<string>")
        seen_versions = flatten(collect_set("versions")).alias("seen")
        seen_df = self.entries().groupBy("blob").agg(seen_versions)
        pending_df = store(
            history.select(_content_hash(text_col))
            .distinct()
            .join(seen_df, "blob", "left")
            .select(
                "blob",
                coalesce(
                    array_except(current_versions, "seen"), current_versions
                ).alias("versions"),
            )
            .filter(size("versions") > 0)
        )
        blobs_df = history.select(
            _content_hash(text_col), text_or_empty(text_col).alias("text")
        ).dropDuplicates(["blob"])
        # When few blobs are pending, the optimizer pushes this semi-join below the text shuffle.
        unscanned_df = blobs_df.join(pending_df, "blob", "left_semi").join(
            pending_df, "blob"
        )
        scanned_df = unscanned_df.select(
            "blob", "versions", find_secrets("text", "versions").alias("findings")
        )
        with preferring(self.spark, LOW_DISK_USAGE_CONF):
            scanned_df.write.mode("append").parquet(self.path)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with its rule ``versions`` and ``findings``."""
        Location(self.spark, self.path).make_folder()
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def _findings(self) -> DataFrame:
        """Return the sorted findings of the current rules for each blob that has any."""
        versions = lit([rule.version for rule in self.rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in self.rules]).cast("array<string>")
        kind = get(kinds, col("rule").cast("int") - 1).alias("kind")
        finding = struct(kind, "start", "end", "secret_start", "secret_end").alias(
            "finding"
        )
        sorted_findings = sort_array(collect_set(struct("start", "rule", finding)))[
            "finding"
        ]
        return store(
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("rule", array_position(versions, col("version")))
            .filter(col("rule") > 0)
            .groupBy("blob")
            .agg(sorted_findings.alias("findings"))
        )


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256)).alias("blob")


def _redact_text(
    text: str | None, findings: list[dict] | None, marker: str
) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for start, end in sorted(
        (finding["secret_start"], finding["secret_end"]) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
