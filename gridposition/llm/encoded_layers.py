"""Decode one level of encoded content in a text and map decoded spans back to their source.

Invalid UTF-8 bytes are represented as lone surrogates, so every layer can be a ``str``.
"""

import base64
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial
from html.entities import html5
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np

from gridposition.llm.batches import offsets_of
from gridposition.llm.compressed_streams import STREAM_MAGIC_PATTERN, find_streams
from gridposition.llm.spans import Span

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Sixteen base64 characters encode twelve bytes, the minimum secret length.
_BASE64_RUN = re.compile(_BASE64_CHAR + "{16,}={0,2}")
_WRAPPED_BASE64 = re.compile(
    rf"(?<!{_BASE64_CHAR})(?:{_BASE64_CHAR}{{60,}}+\r?\n)+{_BASE64_CHAR}*={{0,2}}"
)
_LINE = re.compile(r"[^\n]+")
_LINE_BREAK = re.compile(r"\r?\n")
_PERCENT_ESCAPE = re.compile(
    r"%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
)
# String literal escape sequences and HTML entities that decode to ASCII.
_NAMED_ESCAPES = {
    **{r"\n": "\n", r"\r": "\r", r"\t": "\t"},
    **{"\\" + char: char for char in "\"'/\\"},
    **{
        f"&{name}": text
        for name, text in html5.items()
        if name.endswith(";") and text.isascii()
    },
}
_ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
    r"|&#[Xx]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|"
    + "|".join(map(re.escape, _NAMED_ESCAPES))
)
# ASCII encoded as UTF-16 or UTF-32, in either byte order.
_WIDE_RUN = re.compile(r"(?:[\t\n\r -~]\x00{1,3}){11,}+[ -~]?")
_NULS = re.compile(r"\x00+")
# Invisible characters and full-width ASCII variants.
_OBFUSCATION_CHAR = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_ESCAPE_KINDS = [
    ("url", _PERCENT_ESCAPE),
    ("unicode", _ESCAPE),
    ("unicode", _OBFUSCATION_CHAR),
]
_ANY_ESCAPE = re.compile("|".join(pattern.pattern for _, pattern in _ESCAPE_KINDS))
_PRINTABLE_RUN = re.compile(r"[^\x00-\x1f\x7f\udc80-\udcff]{12}")


class DecodedLayer(NamedTuple):
    """Decoded content. ``to_source`` maps a span of ``text`` to the source span that encodes it."""

    encoding: str
    text: str
    to_source: Callable[[int, int], Span]


def decode_once(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield each layer encoded directly in ``text``. Decompression stops after ``max_bytes``."""
    yield from _decode_escaped_lines(text)
    yield from _decode_wide_char_layers(text)
    yield from _decode_base64_layers(text)
    yield from _decode_compressed_layers(text, max_bytes)


def _to_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _byte_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each character, followed by the total byte length."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    return offsets_of(
        np.where((code_points >= 0xDC80) & (code_points <= 0xDCFF), 1, widths)
    )


def _decode_escape(match: re.Match) -> str:
    if match[0].startswith("%"):
        return _to_text(unquote_to_bytes(match[0]))
    return _unescape(match) if match[0].isascii() else _deobfuscate(match)


def _unescape(match: re.Match) -> str:
    if match[0] in _NAMED_ESCAPES:
        return _NAMED_ESCAPES[match[0]]
    code_point = int(match[match.lastindex], 10 if match["decimal"] else 16)
    return (
        "\ufffd"
        if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
        else chr(code_point)
    )


def _deobfuscate(match: re.Match) -> str:
    is_invisible = unicodedata.category(match[0]) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", match[0])


def _decode_escaped_lines(text: str) -> Iterator[DecodedLayer]:
    """Yield a layer for each line that contains an escape sequence.

    Secrets never span lines, so the other lines do not need to be rescanned. All escape types in a
    line are decoded in one pass (e.g. "url+unicode"), because trying them in every order would
    multiply their nesting depths.
    """
    escape_kinds = [
        (name, pattern) for name, pattern in _ESCAPE_KINDS if pattern.search(text)
    ]
    for line in _LINE.finditer(text) if escape_kinds else ():
        if encodings := [
            name for name, pattern in escape_kinds if pattern.search(text, *line.span())
        ]:
            yield _decode_matches(
                line, "+".join(dict.fromkeys(encodings)), _ANY_ESCAPE, _decode_escape
            )


def _decode_matches(
    region: re.Match,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> DecodedLayer:
    """Decode the matches within a region. Parts alternate between literal and decoded text."""
    text = region.string
    parts = []
    decoded_offsets = [0]
    source_offsets = [region.start()]

    def append_part(part: str, source_end: int) -> None:
        parts.append(part)
        decoded_offsets.append(decoded_offsets[-1] + len(part))
        source_offsets.append(source_end)

    for match in pattern.finditer(text, *region.span()):
        append_part(text[source_offsets[-1] : match.start()], match.start())
        append_part(decode(match), match.end())
    append_part(text[source_offsets[-1] : region.end()], region.end())

    def to_source(start: int, end: int) -> Span:
        first = bisect_right(decoded_offsets, start) - 1
        last = bisect_left(decoded_offsets, end) - 1
        return (
            (
                source_offsets[first]
                if first % 2
                else source_offsets[first] + start - decoded_offsets[first]
            ),
            (
                source_offsets[last + 1]
                if last % 2
                else source_offsets[last] + end - decoded_offsets[last]
            ),
        )

    return DecodedLayer(encoding, "".join(parts), to_source)


def _decode_base64_layers(text: str) -> Iterator[DecodedLayer]:
    runs = [run for run in _BASE64_RUN.finditer(text) if not _is_word(run[0])]
    for run in runs:
        # Try all four alignments: a prefix such as a URL path may also use the base64 alphabet.
        for start in range(run.start(), run.start() + 4):
            if layer := _decode_base64_run(text, start, run.end()):
                yield layer
    for block in _WRAPPED_BASE64.finditer(text) if runs else ():
        yield _decode_matches(block, "wrapped", _LINE_BREAK, lambda _: "")


def _is_word(run: str) -> bool:
    return run.isalpha() and (run[1:].islower() or run.isupper())


def _decode_base64_run(text: str, run_start: int, run_end: int) -> DecodedLayer | None:
    encoded = text[run_start:run_end].rstrip("=")
    data = base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )
    decoded = _to_text(data)
    if not (
        _PRINTABLE_RUN.search(decoded)
        or _WIDE_RUN.search(decoded)
        or STREAM_MAGIC_PATTERN.search(data)
    ):
        return None
    get_offsets = cache(partial(_byte_offsets, decoded))

    def to_source(start: int, end: int) -> Span:
        """Map a decoded span to the four-character base64 groups that encode its bytes."""
        if len(decoded) != len(data):
            start, end = get_offsets()[[start, end]].tolist()
        return run_start + start // 3 * 4, min(run_start + (end + 2) // 3 * 4, run_end)

    return DecodedLayer("base64", decoded, to_source)


def _decode_wide_char_layers(text: str) -> Iterator[DecodedLayer]:
    for run in _WIDE_RUN.finditer(text) if "\0" in text else ():
        yield _decode_matches(run, "wide", _NULS, lambda _: "")


def _decode_compressed_layers(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield a layer for each compressed stream. Any decoded span maps to the whole stream."""
    get_offsets = cache(partial(_byte_offsets, text))
    for stream in find_streams(_to_bytes(text), max_bytes):
        span = bisect_right(get_offsets(), stream.start) - 1, bisect_left(
            get_offsets(), stream.end
        )
        yield DecodedLayer(
            stream.format, _to_text(stream.content), lambda start, end, span=span: span
        )
