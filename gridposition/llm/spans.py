"""Utilities for half-open ``[start, end)`` spans within a text."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def split_around_spans[Text: (str, bytes)](
    text: Text, spans: Iterable[Span]
) -> list[Text]:
    """Return the substrings before, between and after sorted, non-overlapping spans."""
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position:start])
        position = end
    return [*segments, text[position:]]
