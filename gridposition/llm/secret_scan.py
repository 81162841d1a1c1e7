"""Credential detection in text, including nested URL, Unicode, base64 and compression encodings.

The scan is a breadth-first search starting from the original text. Each layer is scanned and
anything decodable within it is queued, until no new layers remain. Findings are mapped back to
offsets in the original text.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gridposition.llm.batches import add_arrow_columns, to_byte_strings
from gridposition.llm.columns import unpack_columns, pack_other_columns
from gridposition.llm.encoded_layers import DecodedLayer, decode_once
from gridposition.llm.spans import Span, merge_spans, split_around_spans

# Finding kind for a region that exceeds the decoding budget, such as a decompression bomb.
OPAQUE = "opaque"
REDACTION = "[REDACTED]"
# Limit on total decoded characters per text: a fixed budget plus a multiple of the text's length.
DECODING_BUDGET_BYTES = 4 << 20
DECODING_BUDGET_FACTOR = 16

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)


class Detector(NamedTuple):
    """A regex rule that reports a secret when capture ``group`` has ``min_length`` or more chars.

    The finding spans that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 0
    whole_match: bool = False


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
DETECTORS = (
    Detector(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        group=2,
        min_length=6,
    ),
    Detector("access", re.compile("AKIA[A-Z0-9]{16,}")),
    Detector("hex", re.compile("[0-9a-f]{24,}")),
)


class Finding(NamedTuple):
    """A secret's code point offsets in the original text, and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


class _Layer(NamedTuple):
    text: str
    path: tuple[DecodedLayer, ...]

    def in_original(self, start: int, end: int) -> Span:
        for step in reversed(self.path):
            start, end = step.to_source(start, end)
        return start, end

    def finding(self, kind: str, start: int, end: int) -> Finding:
        encodings = tuple(step.encoding for step in self.path)
        return Finding(kind, *self.in_original(start, end), encodings)


def find_secrets(text: str, detectors: Sequence[Detector] = DETECTORS) -> list[Finding]:
    """Return all findings, sorted by start, then kind (in detector order), then end.

    Within a layer, matches of the same kind are leftmost and non-overlapping. A span found in
    multiple layers is deduplicated, keeping the finding with the fewest encodings.
    """
    findings: dict[tuple, Finding] = {}
    for finding in _scan_layers(text, detectors):
        findings.setdefault(finding[:3], finding)
    kinds = [*(detector.kind for detector in detectors), OPAQUE]
    return sorted(
        findings.values(), key=lambda f: (f.start, kinds.index(f.kind), f.end)
    )


def _scan_layers(text: str, detectors: Sequence[Detector]) -> Iterator[Finding]:
    budget = DECODING_BUDGET_BYTES + DECODING_BUDGET_FACTOR * len(text)
    # A repeated (text, span) pair means a cycle, or the same decodings applied in another order.
    seen: set[tuple[str, Span]] = set()
    queue = deque([_Layer(text, ())])
    while queue:
        layer = queue.popleft()
        for kind, pattern, group, min_length, whole_match in detectors:
            for match in pattern.finditer(layer.text):
                if len(match[group]) >= min_length:
                    yield layer.finding(kind, *match.span(0 if whole_match else group))
        # A character takes at most four bytes, so a truncated stream always exceeds the budget.
        for decoded in decode_once(layer.text, 4 * (budget + 1)):
            child = _Layer(decoded.text, (*layer.path, decoded))
            size = len(decoded.text)
            if not size or (key := (child.text, child.in_original(0, size))) in seen:
                continue
            if size > budget:
                yield child.finding(OPAQUE, 0, size)
                continue
            budget -= size
            seen.add(key)
            queue.append(child)


def _strings(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``secrets`` column by running ``find_secrets`` on each ``text``, without a shuffle.

    Null and empty texts have no findings. All rows are preserved, and an existing ``secrets``
    column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Finding]]]:
        return [[find_secrets(text, detectors) for text in _strings(texts)]]

    return add_arrow_columns(docs, ["text"], f"secrets {_FINDINGS_TYPE}", scan_batch)


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each merged span of findings in ``text`` with ``REDACTION``.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list[bytes | None]]:
        results = texts.cast(pa.large_binary()).to_pylist()
        for i, text in enumerate(_strings(texts)):
            if spans := merge_spans(
                (f.start, f.end) for f in find_secrets(text, detectors)
            ):
                results[i] = REDACTION.join(split_around_spans(text, spans)).encode()
        return [results]

    redacted_df = add_arrow_columns(
        pack_other_columns(docs, "text"), ["text"], "text binary", redact_batch
    )
    return unpack_columns(
        redacted_df.withColumn("text", redacted_df["text"].cast("string")), docs
    )
