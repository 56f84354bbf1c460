"""Extract raw cell text from a single ``.xlsx`` sheet (ECMA-376). Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

PADDING = " \t"

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class WorkbookError(Exception):
    """Raised when a file is not a readable workbook or the requested sheet is missing."""


class Sheet(NamedTuple):
    """Non-empty cells, stored as ``rows[row_no][column_no] = (trimmed_text, is_numeric)``."""

    rows: dict[int, dict[int, tuple[str, bool]]]
    counts_days_from_1904: bool


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: A is 1, Z is 26 and AA is 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def read_sheet(content: bytes, name: str | None) -> Sheet:
    """Read sheet ``name``, or the first if None. Corrupt files raise, with no partial result."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
            relationships = ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
            sheets = [
                sheet
                for sheet in workbook.iterfind(".//{*}sheet")
                if name in (None, sheet.get("name"))
            ]
            if not sheets:
                raise WorkbookError(f"no sheet named {name}")
            (rel_id,) = (
                value for key, value in sheets[0].items() if key.endswith("}id")
            )
            sheet_rel = {rel.get("Id"): rel for rel in relationships}[rel_id]
            shared_strings = [
                _extract_text(item)
                for rel in relationships
                if rel.attrib["Type"].endswith("/sharedStrings")
                for item in _iter_elements(archive, rel, "}si")
            ]
            rows = dict(
                _parse_rows(_iter_elements(archive, sheet_rel, "}row"), shared_strings)
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise WorkbookError(f"unreadable: {error}") from error
    properties = workbook.iterfind("{*}workbookPr")
    return Sheet(
        rows, any(prop.get("date1904") in ("1", "true") for prop in properties)
    )


def _iter_elements(
    archive: zipfile.ZipFile, rel: ElementTree.Element, tag: str
) -> Iterator:
    part_path = posixpath.normpath(posixpath.join("xl", rel.attrib["Target"])).lstrip(
        "/"
    )
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag):
                yield element
                element.clear()


def _parse_rows(
    elements: Iterator, shared_strings: list[str]
) -> Iterator[tuple[int, dict]]:
    row_no = 0
    for row in elements:
        # Row and cell references are optional and default to the previous position plus one.
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        namespace = row.tag.removesuffix("row")
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column_no = (
                column_number(address.rstrip("0123456789"))
                if address
                else column_no + 1
            )
            text = cell.findtext(namespace + "v", "").strip(PADDING)
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(namespace + "is")))
            elif cell_type == "b" and text:
                text = "FALSE" if text == "0" else "TRUE"
            if text and cell_type != "e":
                cells[column_no] = (text, cell_type == "n")
        if cells:
            yield row_no, cells


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic guides."""
    fragments = [
        (child.text if child.tag.endswith("}t") else child.findtext("{*}t")) or ""
        for child in item
        if child.tag.endswith(("}t", "}r"))
    ]
    text = "".join(fragments)
    if "_x" in text:
        text = re.sub(
            "_x00([0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text
        )
    return text.strip(PADDING)
