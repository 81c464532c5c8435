"""Secret detection using three fixed patterns and a scan for high-entropy strings.

Shannon entropy is computed over a sliding window on each candidate string. Each character class has its own window
size and threshold, since hexadecimal has a lower maximum entropy than base64. The sliding window detects keys
embedded in longer, low-entropy strings, which scoring the whole string would miss.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermart.llm.documents import with_text


class Span(NamedTuple):
    """A finding, with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class CharacterClass(NamedTuple):
    """A rule that flags runs of ``alphabet`` matching ``mixed`` if any ``window`` reaches ``bits`` per character."""

    kind: str
    alphabet: str
    mixed: str
    window: int
    bits: float


# Ordered from narrowest to widest alphabet. ``mixed`` excludes words, which lack interior digits and case changes.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", r"[0-9][a-fA-F]+[0-9]", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", r"[A-Z][2-7]+[A-Z]", 24, 3.6),
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        r"[A-Za-z][0-9]+[A-Za-z]|(?:[a-z][A-Z]{1,3}[a-z]?){3}",
        20,
        3.85,
    ),
)

# High-entropy strings that aren't secrets: UUIDs, placeholders and sequential characters.
ALLOWED_VALUES = (
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"example|sample|dummy|placeholder|changeme|your[_-]",
    r"abcdefgh|01234567|12345678|qwertyui",
    r"^sha(?:1|256|384|512)-",
)
# Prefixes that immediately precede a checksum, a revision or embedded data.
ALLOWED_CONTEXTS = (
    r"\b(?:commit|revision|checksum|digest|etag|integrity|md5|sha-?(?:1|224|256|384|512))(?:sum)?\W{1,4}",
    r";base64,",
)

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_KEY_FORMATS = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
_CONTEXT_LENGTH = 24

PATTERN_KINDS = ("assign", *_KEY_FORMATS)


class Scanner:
    """Scans a single text for secrets. Allowlists suppress only entropy findings, never fixed-pattern matches."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allowed_values: Sequence[str] = ALLOWED_VALUES,
        allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
    ):
        self._runs = {
            char_class: f"[{char_class.alphabet}]{{{char_class.window},}}"
            for char_class in classes
        }
        self._allowed_values = [
            re.compile(value, re.IGNORECASE) for value in allowed_values
        ]
        self._allowed_contexts = [
            re.compile(rf"(?:{context})\Z", re.IGNORECASE)
            for context in allowed_contexts
        ]
        self.any_candidate = "|".join(
            [_ASSIGNMENT, *_KEY_FORMATS.values(), *self._runs.values()]
        )

    def scan(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then by the declaration order of their kinds."""
        return sorted(
            [*_pattern_spans(text), *self._entropy_spans(text)],
            key=lambda span: span.start,
        )

    def _entropy_spans(self, text: str) -> Iterator[Span]:
        seen_spans = set()
        for char_class, pattern in self._runs.items():
            for match in re.finditer(pattern, text):
                if match.span() in seen_spans:
                    continue
                seen_spans.add(match.span())
                if re.search(char_class.mixed, match[0]) and not self._is_allowed(
                    match
                ):
                    if any(
                        entropy >= char_class.bits
                        for entropy in window_entropies(match[0], char_class.window)
                    ):
                        yield Span(char_class.kind, *match.span())

    def _is_allowed(self, match: re.Match) -> bool:
        context = match.string[max(match.start() - _CONTEXT_LENGTH, 0) : match.start()]
        is_allowed_value = any(
            pattern.search(match[0]) for pattern in self._allowed_values
        )
        return is_allowed_value or any(
            pattern.search(context) for pattern in self._allowed_contexts
        )


def find_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in the full text.

    Findings of different kinds may overlap. Null or empty text has no findings. Rows are scanned independently.
    An existing ``secrets`` column is overwritten and other columns pass through.
    """
    spans_schema = "array<struct<kind: string, start: long, end: long>>"
    findings = _scan_candidates(
        scanner or Scanner(), lambda _, secrets: secrets, spans_schema
    )
    return docs.withColumn("secrets", coalesce(findings, array().cast(spans_schema)))


def redact_secrets(
    docs: DataFrame, scanner: Scanner | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace findings with ``mask``, merging overlaps. Null texts and texts without findings are unchanged."""
    masked = _scan_candidates(
        scanner or Scanner(),
        lambda text, secrets: _mask_secrets(text, secrets, mask),
        "string",
    )
    return with_text(docs, coalesce(masked, "text"))


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window in bits per character, updating the counts incrementally."""
    n_log_n = [
        count * math.log2(count) if count else 0.0 for count in range(window + 1)
    ]
    counts: Counter[str] = Counter()
    n_log_n_sum = 0.0
    for i, incoming in enumerate(text):
        if i >= window:
            outgoing = text[i - window]
            counts[outgoing] -= 1
            n_log_n_sum -= n_log_n[counts[outgoing] + 1] - n_log_n[counts[outgoing]]
        counts[incoming] += 1
        n_log_n_sum += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        if i >= window - 1:
            yield math.log2(window) - n_log_n_sum / window


def _pattern_spans(text: str) -> Iterator[Span]:
    for match in re.finditer(_ASSIGNMENT, text, re.ASCII):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in _KEY_FORMATS.items():
        yield from (Span(kind, *match.span()) for match in re.finditer(pattern, text))


def _mask_secrets(text: str, secrets: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_candidates(
    scanner: Scanner,
    build_result: Callable[[str, list[Span]], object],
    result_type: str,
) -> Column:
    """Scan each text and apply ``build_result``, or return null if Arrow's linear-time prefilter finds no candidate."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, scanner.any_candidate)
        ).tolist():
            text = texts[i].as_py()
            results[i] = build_result(text, scanner.scan(text))
        return pa.array(results, arrow_type)

    return scan("text")
