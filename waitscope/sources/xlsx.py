"""Read the cell text of one sheet of an .xlsx file (ECMA-376). Runs on executors, once per file."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Sheet = dict[int, dict[int, str]]
"""Non-empty cell text, keyed by 1-based row number and then by 0-based column index."""

# Sheet size limits of the .xlsx format.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

_CHUNK_BYTES = 256 * 1024

# Errors raised by the zip and XML readers for truncated, encrypted or otherwise corrupt content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a valid workbook."""


def read_sheet(content: bytes, sheet_name: str) -> Sheet | None:
    """Return the cells of the named sheet, or None if the workbook has no such sheet."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _read_sheet(archive, sheet_name)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbookError(
            str(error) if content else "File is empty"
        ) from error


def _read_sheet(archive: zipfile.ZipFile, sheet_name: str) -> Sheet | None:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    sheet_rel_ids = {
        sheet.get("name"): rel_id
        for sheet in _iter_children(archive, workbook_part, "*/{*}sheets")
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }
    if sheet_name not in sheet_rel_ids:
        return None
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _join_text_runs(item)
            for item in _iter_children(archive, parts["sharedStrings"])
        ]

    sheet: Sheet = {}
    column_index = cache(_column_index)
    row_number = 0
    for row in _iter_children(
        archive, parts[sheet_rel_ids[sheet_name]], "*/{*}sheetData"
    ):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise ValueError(f"Bad row number {row_number}")
        cells = sheet.setdefault(row_number, {})
        column = -1
        for cell in row:
            address = cell.get("r")
            column = (
                column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if text := _parse_cell_text(cell, shared_strings):
                cells[column] = text
    return sheet


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members a part references, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    members = {}
    for rel in _iter_children(archive, posixpath.join(folder, "_rels", f"{name}.rels")):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        members[rel.attrib["Id"]] = members[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return members


def _iter_children(
    archive: zipfile.ZipFile, member: str, path: str = "*"
) -> Iterator[Element]:
    """Stream the children of the element at `path`, keeping one XML chunk in memory at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.iterfind(path):
        yield from parent


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _join_text_runs(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(_join_text_runs(child))
    return "".join(fragments)


def _column_index(letters: str) -> int:
    """Convert column letters such as 'AB' to a 0-based index."""
    column_number = 0
    for letter in letters.upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"Bad column {letters!r}")
    return column_number - 1
