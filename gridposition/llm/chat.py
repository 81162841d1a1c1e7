"""Formatting conversations for training, with built-in functions only.

A turn is a role and a list of typed parts. It is written as::

    <turn user>What is in <image 1/> and is 1 &lt; 2?</turn>

``&``, ``<`` and ``>`` are escaped in roles and texts, so nothing that a speaker says can pass for a
marker or a placeholder, and ``parse_turns`` gets the turns back exactly.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from gridposition.operators.groups import join_null_safe, with_row_numbers
from gridposition.storage.scratch import checkpoint_to_parquet

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"
PART_TYPE = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
ASSISTANT = "assistant"
TURNS_PER_SEGMENT = 256

_OPEN, _CLOSE = "<turn", "</turn>\n"
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
_SEGMENT = ["conv_id", "segment"]
_ORDER = ["turn", "role", "parts"]


def escape(text: Column) -> Column:
    """``text`` without any character that the template gives a meaning."""
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def to_text_parts(text: Column) -> Column:
    """The ``parts`` of a turn that is plain text."""
    return array(struct(lit(TEXT), text, *[lit(None)] * 5).cast(PART_TYPE))


class PartVisitor(ABC):
    """Builds one expression that treats each type of part in its own way.

    A part without a type is text. A type that is not known fails the job, since guessing would put
    the wrong number of tokens into training data.
    """

    def visit(self, part: Column) -> Column:
        kind = _part_type(part)
        return (
            when(kind == TEXT, self.text(part))
            .when(kind == IMAGE, self.image(part))
            .when(kind == AUDIO, self.audio(part))
            .when(kind == DOCUMENT, self.document(part))
            .otherwise(raise_error(concat(lit("unknown type of chat part: "), kind)))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


def _part_type(part: Column) -> Column:
    return coalesce(part["type"], lit(TEXT))


@dataclass(frozen=True)
class RenderingVisitor(PartVisitor):
    """A part as it appears in the output; ``number`` counts the turn's attachments from 1."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(coalesce(part["text"], lit("")))

    def _placeholder(self, part: Column) -> Column:
        return concat(lit("<"), part["type"], lit(" "), self.number, lit("/>"))

    image = audio = document = _placeholder


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """How many tokens the model puts in a placeholder's place. An unknown size is one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return across * down

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount), lit(1))


def format_conversations(
    turns: DataFrame,
    tokens: PartVisitor = TokenCountVisitor(),
    trained_role: str = ASSISTANT,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    No row of the result holds more than ``turns_per_segment`` turns. Its key is ``conv_id``,
    ``segment``, a range of so many turn numbers, and ``overflow``, which is 0 unless repeated or
    null numbers make a segment run over into further rows. An ordinary conversation is one row. An
    endless one is spread over many tasks, and its rows, in the order of their keys, concatenate to
    the whole. The other columns are:

    - ``formatted``: the text.
    - ``loss_spans``: ``start`` and ``end``, in code points, of each text part of ``trained_role``.
    - ``attachments``: ``type``, ``uri``, ``start``, ``end`` and ``tokens`` of each placeholder.
    - ``attachment_tokens``: the sum of those tokens.

    Null parts and texts are empty, and a null role is written as ``<turn>``. Null turn numbers come
    first, ties are ordered by role and then content, and repeated rows are all written. Null
    ``conv_id`` is one conversation. Other columns are ignored.
    """
    order = Window.partitionBy(*_SEGMENT, "overflow").orderBy(*_ORDER)
    flat = _assign_segments(turns, turns_per_segment)
    # Numbering comes first, so that only the input crosses the shuffle and not what is rendered.
    flat = flat.withColumn("place", row_number().over(order))
    flat = flat.withColumn("pieces", _render_parts(tokens))

    role = concat(lit(" "), escape(col("role")))
    flat = flat.withColumn("opening", concat_ws("", lit(_OPEN), role, lit(">")))
    flat = flat.withColumn("text", concat_ws("", "opening", "pieces.text", lit(_CLOSE)))
    through = F.sum(F.length("text")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    flat = flat.withColumn("start", through - F.length("text"))

    located = _compute_piece_spans(
        col("start") + F.length("opening"), col("role").eqNullSafe(trained_role)
    )
    in_order = sort_array(
        collect_list(struct("place", "text", located.alias("pieces")))
    )
    segments = flat.groupBy(*_SEGMENT, "overflow").agg(in_order.alias("turns"))

    pieces = flatten("turns.pieces")
    trained = F.filter(pieces, lambda piece: piece["trained"] & (piece["type"] == TEXT))
    attached = F.filter(pieces, lambda piece: piece["type"] != TEXT)
    spans = transform(
        trained, lambda piece: piece.dropFields("type", "uri", "tokens", "trained")
    )
    return segments.select(
        *_SEGMENT,
        "overflow",
        array_join("turns.text", "").alias("formatted"),
        spans.alias("loss_spans"),
        transform(attached, lambda piece: piece.dropFields("trained")).alias(
            "attachments"
        ),
        _array_sum(pieces["tokens"]).alias("attachment_tokens"),
    )


def _assign_segments(turns: DataFrame, most: int) -> DataFrame:
    """Add ``segment`` and ``overflow``, so that at ``most`` turns of a conversation share both.

    Counting reads no text, and only the turns of a segment that runs over need to be ranked.
    """
    flat = turns.select("conv_id", floor(col("turn") / most).alias("segment"), *_ORDER)
    flat = flat.withColumn("overflow", lit(0).cast("long"))
    crowded = checkpoint_to_parquet(
        flat.groupBy(_SEGMENT).count().where(col("count") > most), "crowded-segments"
    )
    if crowded.isEmpty():
        return flat
    # A number lets the copies of a row lie in several ranges. Once written, no retry changes it.
    tied = join_null_safe(flat, crowded, _SEGMENT, "semi")
    tied = checkpoint_to_parquet(
        tied.withColumn("copy", monotonically_increasing_id()), "tied-turns"
    )
    ranked = with_row_numbers(tied, _SEGMENT, [*_ORDER, "copy"])
    ranked = ranked.withColumn("overflow", floor((col("row_no") - 1) / most))
    return join_null_safe(flat, crowded, _SEGMENT, "anti").union(
        ranked.select(flat.columns)
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _render_parts(tokens: PartVisitor) -> Column:
    """What the visitors make of each of the turn's ``parts``."""
    parts = coalesce("parts", array())

    def piece(part: Column, index: Column) -> Column:
        number = size(
            F.filter(F.slice(parts, 1, index + 1), lambda one: _part_type(one) != TEXT)
        )
        return struct(
            _part_type(part).alias("type"),
            part["uri"].alias("uri"),
            RenderingVisitor(number.cast("string")).visit(part).alias("text"),
            tokens.visit(part).cast("long").alias("tokens"),
        )

    return transform(parts, piece)


def _compute_piece_spans(origin: Column, trained: Column) -> Column:
    """The turn's ``pieces`` with their places in the segment instead of their texts."""

    def locate(piece: Column, index: Column) -> Column:
        earlier = transform(
            F.slice("pieces", 1, index), lambda one: F.length(one["text"])
        )
        start = origin + _array_sum(earlier)
        return struct(
            piece["type"].alias("type"),
            piece["uri"].alias("uri"),
            start.alias("start"),
            (start + F.length(piece["text"])).alias("end"),
            piece["tokens"].alias("tokens"),
            trained.alias("trained"),
        )

    return transform("pieces", locate)


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text; placeholders stay in the text."""

    def parse(turn: Column) -> Column:
        opening = substring_index(turn, ">", 1)
        role = when(opening != _OPEN, unescape(substr(opening, lit(len(_OPEN) + 2))))
        text = unescape(substr(turn, F.length(opening) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(F.filter(split(formatted, _CLOSE), lambda turn: turn != ""), parse)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """What the spans cover, unescaped, with nothing between them."""

    def covered(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return substr(formatted, start.cast("int"), length.cast("int"))

    return unescape(array_join(transform(spans, covered), ""))
