"""Detect secrets, including multi-part credentials whose components look harmless in isolation.

Strong (high-confidence) matches are always reported. Short passwords, high-entropy keys, usernames and addresses
are only weak candidates. An interval join pairs each secret with nearby identifiers and endpoints in the same
paragraph, and weak candidates are reported only if they complete a credential. Paragraphs never span documents,
so the join runs within the scan and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fundstrata.llm.tasks import map_texts

MAX_DISTANCE = 200
MASK = "[REDACTED]"

# A named secret is labelled by its context. A bare secret could be a checksum unless an identifier is nearby.
NAMED_SECRET = "named secret"
BARE_SECRET = "bare secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, whose ``value`` group captures the sensitive part of a match."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= 4 and all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


def _assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?(?P<value>{value})"""


_UNQUOTED_VALUE_CHAR = r"""[^\s\x0B"',;&<>\[\]]"""

# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        NAMED_SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        strong=True,
        accepts=lambda value: len(value) >= 12,
    ),
    Detector("access", IDENTIFIER, "(?P<value>AKIA[A-Z0-9]{14,})", strong=True),
    Detector("hex", BARE_SECRET, "(?P<value>[0-9a-f]{16,})", strong=True),
    Detector(
        "password",
        NAMED_SECRET,
        _assignment_pattern(
            "pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|account)[_-]?key",
            _UNQUOTED_VALUE_CHAR + "{4,}",
        ),
    ),
    Detector(
        "url_password", NAMED_SECRET, r"://[^\s\x0B:/@]+:(?P<value>[^\s\x0B/@\[]+)@"
    ),
    Detector(
        "key", BARE_SECRET, "(?P<value>[A-Za-z0-9+/]{32,}={0,2})", accepts=_looks_random
    ),
    Detector(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            "user(?:[_-]?(?:name|id))?|login|(?:client|account|key|app)[_-]?(?:id|name)",
            _UNQUOTED_VALUE_CHAR + "{2,}",
        ),
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"\b(?P<value>[A-Za-z][A-Za-z0-9+]{{1,20}}://{_UNQUOTED_VALUE_CHAR}+)",
    ),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern(
            "host(?:name)?|server|endpoint", r"[A-Za-z0-9][A-Za-z0-9.:/-]*[A-Za-z0-9]"
        ),
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)

# Text that matches none of these patterns cannot have findings. RE2 checks this in a single pass.
_PREFILTER_PATTERN = "|".join(
    detector.pattern.replace("?P<value>", "?:")
    for detector in DETECTORS
    if detector.strong or detector.role in (NAMED_SECRET, BARE_SECRET)
)
_PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"

_SPAN_FIELDS = ("start", "end", "value_start", "value_end", "credential")
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), *((name, pa.int32()) for name in _SPAN_FIELDS)])
)
_SPANS_DDL = f"array<struct<kind: string, {', '.join(f'`{name}`: int' for name in _SPAN_FIELDS)}>>"


@dataclass
class _Match:
    detector: Detector
    span: tuple[int, int]
    value: tuple[int, int]
    scope: int
    credential: int | None = None


def _find_candidates(text: str) -> list[_Match]:
    """Return all matches sorted by start offset, dropping weak matches with the same value span as a strong one."""
    paragraph_breaks = [match.start() for match in re.finditer(_PARAGRAPH_BREAK, text)]
    matches = [
        _Match(
            detector,
            match.span(),
            match.span("value"),
            bisect_right(paragraph_breaks, match.start()),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match["value"])
    ]
    strong_spans = {m.value for m in matches if m.detector.strong}
    return sorted(
        (m for m in matches if m.detector.strong or m.value not in strong_spans),
        key=lambda m: m.span[0],
    )


def _interval_join(
    secrets: list[_Match], context: list[_Match], max_distance: int
) -> Iterator[tuple[_Match, list[_Match]]]:
    """Yield each secret with the ``context`` matches within ``max_distance`` characters in the same paragraph.

    ``context`` must be sorted by start offset.
    """
    starts = [match.span[0] for match in context]
    running_max_ends = list(accumulate((match.span[1] for match in context), max))
    for secret in secrets:
        low, high = secret.span[0] - max_distance, secret.span[1] + max_distance
        nearby = context[
            bisect_left(running_max_ends, low) : bisect_right(starts, high)
        ]
        yield secret, [
            match
            for match in nearby
            if match.span[1] >= low and match.scope == secret.scope
        ]


def _find_secrets(text: str, max_distance: int) -> list[_Match]:
    matches = _find_candidates(text)
    secrets = [
        match for match in matches if match.detector.role in (NAMED_SECRET, BARE_SECRET)
    ]
    context = [
        match for match in matches if match.detector.role in (IDENTIFIER, ENDPOINT)
    ]
    for secret, nearby in _interval_join(secrets, context, max_distance):
        if any(
            secret.detector.role == NAMED_SECRET or match.detector.role == IDENTIFIER
            for match in nearby
        ):
            credential_ids = [
                match.credential for match in nearby if match.credential is not None
            ]
            for component in (secret, *nearby):
                if component.credential is None:
                    component.credential = min(credential_ids, default=secret.span[0])
    return [
        match
        for match in matches
        if match.detector.strong or match.credential is not None
    ]


def _scan(
    texts: pa.Array, max_distance: int
) -> Iterator[tuple[int, str, list[_Match]]]:
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row_index].as_py()
        yield row_index, text, _find_secrets(text, max_distance)


def secret_spans(text: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """Return all findings in the text, sorted by start offset. Null or empty text yields an empty array.

    Each finding has a ``kind``, the ``start`` and ``end`` of the match, and the ``value_start`` and ``value_end``
    of its sensitive part. Offsets are zero-based code points with exclusive ends. Spans of different kinds may
    overlap. For linked matches, which are within ``max_distance`` characters of their secret, ``credential`` is
    the start offset of the credential's first secret.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row_index, _, matches in _scan(texts, max_distance):
            findings[row_index] = [
                (m.detector.kind, *m.span, *m.value, m.credential) for m in matches
            ]
        return pa.array(findings, _SPANS_TYPE)

    return map_texts(text, find_spans, _SPANS_DDL)


def redact_text(
    text: Column, max_distance: int = MAX_DISTANCE, mask: str = MASK
) -> Column:
    """Replace sensitive values with ``mask``, merging overlapping or adjacent spans. Nulls are preserved."""

    def redact_chunk(texts: pa.Array) -> pa.Array:
        is_scanned = np.zeros(len(texts), bool)
        redacted_texts = []
        for row_index, original, matches in _scan(texts, max_distance):
            segments, cursor = [], 0
            for start, end in sorted(match.value for match in matches):
                if start > cursor or not segments:
                    segments += [original[cursor:start], mask]
                cursor = max(cursor, end)
            is_scanned[row_index] = True
            redacted_texts.append("".join(segments) + original[cursor:])
        return pc.replace_with_mask(
            texts, pa.array(is_scanned), pa.array(redacted_texts, texts.type)
        )

    return map_texts(text, redact_chunk, "string")


def scan_secrets(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return doc_id and the :func:`secret_spans` of every row, including duplicates. Other columns are ignored."""
    return docs.select("doc_id", secret_spans(col("text"), max_distance).alias("spans"))


def redact_secrets(
    docs: DataFrame, max_distance: int = MAX_DISTANCE, mask: str = MASK
) -> DataFrame:
    """Apply :func:`redact_text` to the ``text`` column, preserving all rows and other columns."""
    return docs.withColumn("text", redact_text(col("text"), max_distance, mask))
