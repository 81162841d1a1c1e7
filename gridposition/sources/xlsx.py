"""Read the stored cell values from the first sheet of an XLSX file. Runs on executors."""

import io
import posixpath
import zipfile
from collections.abc import Collection, Iterator
from functools import reduce
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.parsers.expat import ParserCreate

Cell = str | float | None
Row = tuple[int, dict[int, Cell]]

_CHUNK_BYTES = 1 << 14
_MAX_ROW_DIGITS = 7


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for A, 27 for AA, 0 for a missing cell reference."""
    return reduce(lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1, letters, 0)


class FirstSheetReader:
    """Streaming reader for the first sheet in tab order, regardless of its archive part name."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._related("")["officeDocument"]
        parts = self._related(workbook_part)
        workbook = fromstring(self._archive.read(workbook_part))

        properties = workbook.find("{*}workbookPr")
        self.uses_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

        sheet = workbook.find("{*}sheets/{*}sheet")
        self._part = parts[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        self._ns = workbook.tag.removesuffix("workbook")
        self._strings = []
        if parts.get("sharedStrings") in self._archive.namelist():
            self._strings = [
                self._text(item) for item in self._children(parts["sharedStrings"], "*")
            ]

    def rows(self) -> Iterator[Row]:
        """Yield each stored row's number and its cells keyed by column number, both 1-based.

        A missing or invalid row number defaults to the previous row number plus one.
        """
        column_cache: dict[str, int] = {}
        row_number = 0
        for row in self._children(self._part, "*/{*}sheetData"):
            row_ref = row.get("r", "")
            row_number = (
                int(row_ref)
                if row_ref.isdecimal() and len(row_ref) <= _MAX_ROW_DIGITS
                else row_number + 1
            )
            cells, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_cache:
                    column_cache[letters] = _column_number(letters)
                column = column_cache[letters] or column + 1
                cells[column] = self._value(cell)
            yield row_number, cells

    def may_hold(self, texts: Collection[str]) -> bool:
        """Return whether any cell might equal one of ``texts``, with no false negatives.

        This prefilter takes about half the time of ``rows``. It matches on prefixes, because a
        string's first fragment is a prefix of it however it is split into runs. False is returned
        only after parsing the whole sheet, so a corrupt sheet raises here as it does in ``rows``.
        """
        if "" in texts or any(text in texts for text in self._strings):
            return True
        prefixes = {text[: i + 1] for text in texts for i in range(len(text))}
        return not all(map(prefixes.isdisjoint, self._text_pieces()))

    def _text_pieces(self) -> Iterator[list[str]]:
        """Yield the sheet's character data fragments by chunk. No fragment spans two elements."""
        parser = ParserCreate(namespace_separator="}")
        with self._archive.open(self._part) as stream:
            is_last = False
            while not is_last:
                chunk, fragments = stream.read(_CHUNK_BYTES), []
                is_last = not chunk
                parser.CharacterDataHandler = fragments.append
                parser.Parse(chunk, is_last)
                yield fragments

    def _related(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _children(self, part: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path``, releasing them to limit memory use."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        parent = None
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := document.find(path)) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from () if parent is None else parent

    def _text(self, item: Element) -> str:
        """Extract the content of a plain or rich text item, excluding phonetic hints."""
        runs = [item, *item.findall(self._ns + "r")]
        return "".join([run.findtext(self._ns + "t", "") for run in runs])

    def _value(self, cell: Element) -> Cell:
        """Parse a cell as a string or number. Return None for empty, boolean and error cells."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._ns + "is")
            return None if item is None else self._text(item)
        raw_value = cell.findtext(self._ns + "v")
        if cell_type in ("str", "d"):
            return raw_value
        try:
            if cell_type == "s":
                return self._strings[int(raw_value)]
            return float(raw_value) if cell_type == "n" else None
        except (TypeError, ValueError, IndexError):
            return None
