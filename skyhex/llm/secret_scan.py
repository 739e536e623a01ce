"""Secret detection and redaction, using a trigram index to prefilter documents for each pattern."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyhex.llm.corpus import prepare_documents, deduplicate_by_id
from skyhex.llm.staging import StagingArea, stage
from skyhex.llm.trigram_index import build_index, search_index
from skyhex.llm.trigram_queries import ANY_TEXT, AllOf, trigram_query, trigrams_in


class Span(NamedTuple):
    """A secret's location as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, and must have at least
    ``min_length`` characters. Its span covers that group or, with ``whole_match``, the entire
    match, including e.g. the variable name in an assignment. Patterns use ``re.ASCII``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def find(self, text: str) -> list[Span]:
        return [
            Span(self.kind, *match.span(0 if self.whole_match else self.group))
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\S]{16,}?"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----)"
        # If a block has no END marker, no later one does. Consume the rest to keep the scan linear.
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\S]*",
        group=1,
    ),
    # A key in a truncated page: its header fields, complete lines and final partial line.
    SecretRule(
        "private_key_start",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[\w-]++: [\w,-]++)*+"
        r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++"
        r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?![^\r\n\\]))?+"
        r"(?!(?:\s|\\[rn])*+-----END [A-Z ]*+-----)",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end) per document, sorted by start, then rule.

    A rule runs only on documents that contain its required trigrams, or on all if it has none.
    Pass a prebuilt ``index`` of all trigrams to try new rules without reindexing.

    Spans of different kinds may overlap. Null and empty texts have no spans, and long texts are
    scanned in full. See :mod:`skyhex.llm` for how null ids, duplicate ids and extra columns are
    handled.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    scanned = _scan(
        prepare_documents(documents), rules, index, lambda _, spans: spans, spans_type
    )
    return scanned.select("row.doc_id", col("outcome").alias("spans"))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret with ``mask``, preserving all columns.

    Overlapping or adjacent secrets share one mask. Null texts and texts without secrets are
    unchanged.
    """

    def redact(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        segments = [text[: spans[0].start]]
        cursor = spans[0].end
        for span in spans:
            if span.start > cursor:
                segments.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return mask.join([*segments, text[cursor:]])

    scanned = _scan(deduplicate_by_id(documents), rules, None, redact, "string")
    redacted = col("row").withField("text", col("outcome"))
    return scanned.select(redacted.alias("row")).select("row.*")


def _scan(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    outcome_fn: Callable[[str | None, list[Span]], object],
    outcome_type: str,
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``outcome_fn(text, spans)`` as ``outcome``."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Every rule needs a kind of its own.")
    indexed = {kind: query for kind, query in queries.items() if query != ANY_TEXT}
    unindexed_kinds = queries.keys() - indexed.keys()
    arrow_type = to_arrow_type(DataType.fromDDL(outcome_type))

    with StagingArea(documents.sparkSession) as staging:
        if index is None:
            index = staging.stage(
                build_index(documents, trigrams_in(AllOf((*indexed.values(),))))
            )
        candidates = stage(search_index(index, indexed))

    @arrow_udf(outcome_type)
    def verify(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        outcomes = []
        for value, candidate_kinds in zip(texts, candidate_lists.to_pylist()):
            text, kinds = value.as_py(), unindexed_kinds.union(candidate_kinds or ())
            spans = [
                span
                for rule in rules
                if rule.kind in kinds
                for span in rule.find(text or "")
            ]
            outcomes.append(
                outcome_fn(text, sorted(spans, key=lambda span: span.start))
            )
        return pa.array(outcomes, arrow_type)

    rows = documents.select("doc_id", struct("*").alias("row")).join(
        candidates, "doc_id", "left"
    )
    return rows.select(
        "row", verify(col("row.text").cast("string"), "names").alias("outcome")
    )
