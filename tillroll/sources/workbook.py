"""Invoice lines from ZIP archives that each hold an Excel workbook.

Archives are read with Spark's ``binaryFile`` source, one row per archive,
and decoded in ``mapInPandas``: work is parallel across archives. Inside
an archive the first member whose name ends in ``.xlsx`` (any case) is
opened, and the first sheet of that workbook is parsed piece by piece, so a
sheet is never held as a whole tree. Cells come back as text
(shared and inline strings, numbers as written); a blank cell is NULL. A
number whose style is a date format is a date: it comes back as
``YYYY-MM-DD HH:MM:SS``, exact to the second.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import SOURCE_COLUMNS

# SpreadsheetML and relationship namespaces of the Office Open XML format.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

BATCH_ROWS = 10_000
# Bytes of a sheet that are parsed at a time.
PIECE_BYTES = 1 << 18

_CELL_REF = re.compile(r"^([A-Z]+)")


# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# What a format code shows as it is: quoted text, escaped characters, conditions and colours.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[(?!h+\]|m+\]|s+\])[^\]]*\]|_.|\*.', re.IGNORECASE)
# Whole days from the first day of the date system to the last one a workbook can hold.
_LAST_DAY = 2_958_465


class MissingWorkbookError(ValueError):
    """Raised when an archive holds no ``.xlsx`` member."""


def _q(ns: str, tag: str) -> str:
    return f"{{{ns}}}{tag}"


_ROW, _CELL, _VALUE, _INLINE, _TEXT = (_q(MAIN_NS, tag) for tag in ("row", "c", "v", "is", "t"))


def first_workbook_member(archive: zipfile.ZipFile, name: str) -> str:
    """Name of the first ``.xlsx`` member in archive order, ignoring case."""
    for info in archive.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".xlsx"):
            return info.filename
    raise MissingWorkbookError(f"archive {name} holds no .xlsx workbook")


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    with book.open("xl/workbook.xml") as f:
        rel_id = None
        for _, elem in iterparse(f):
            if elem.tag == _q(MAIN_NS, "sheet"):
                rel_id = elem.get(_q(DOC_REL_NS, "id"))
                break
    if rel_id is None:
        raise ValueError("workbook has no sheet")
    with book.open("xl/_rels/workbook.xml.rels") as f:
        for _, elem in iterparse(f):
            if elem.tag == _q(PKG_REL_NS, "Relationship") and elem.get("Id") == rel_id:
                target = elem.get("Target")
                if target.startswith("/"):
                    return target.lstrip("/")
                return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"workbook names no part for sheet {rel_id}")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    strings: list[str] = []
    with book.open("xl/sharedStrings.xml") as f:
        for _, elem in iterparse(f):
            if elem.tag == _q(MAIN_NS, "si"):
                strings.append("".join(t.text or "" for t in elem.iter(_q(MAIN_NS, "t"))))
                elem.clear()
    return strings


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """Cell styles, by their number as text, that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    formats = set(map(str, _DATE_FORMATS))
    styles: list[str | None] = []
    with book.open("xl/styles.xml") as f:
        for _, elem in iterparse(f):
            if elem.tag == _q(MAIN_NS, "numFmt"):
                shown = _LITERAL.sub("", elem.get("formatCode") or "").lower()
                change = formats.add if re.search("[ymdhs]", shown) else formats.discard
                change(elem.get("numFmtId"))
            elif elem.tag == _q(MAIN_NS, "cellXfs"):
                styles = [xf.get("numFmtId") for xf in elem.iter(_q(MAIN_NS, "xf"))]
    return {str(n) for n, number_format in enumerate(styles) if number_format in formats}


def _first_day(book: zipfile.ZipFile) -> dt.datetime:
    """Day 0 of the workbook's dates, which count from 1900 or 1904."""
    with book.open("xl/workbook.xml") as f:
        for _, elem in iterparse(f):
            if elem.tag == _q(MAIN_NS, "workbookPr") and elem.get("date1904") in ("1", "true"):
                return dt.datetime(1904, 1, 1)
    return dt.datetime(1899, 12, 30)


def date_text(number: str, first_day: dt.datetime) -> str:
    """A date cell's number of days as date and time, rounded to the second.

    Numbers that are no date of the workbook's calendar stay as they are.
    """
    days = float(number)
    if not 0 <= days <= _LAST_DAY:
        return number
    if days < 60 and first_day.year == 1899:
        days += 1  # the calendar from 1900 has a 29 February 1900, as day 60
    return str(first_day + dt.timedelta(seconds=round(days * 86_400)))


@functools.lru_cache(maxsize=1 << 14)
def _column_index(ref: str, fallback: int) -> int:
    """Column number of a cell reference, whose row number may be left out."""
    letters = _CELL_REF.match(ref)
    if not letters:
        return fallback
    index = 0
    for ch in letters.group(1):
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _cell_text(cell: Element, strings: list[str], date_styles: set[str], first_day: dt.datetime) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        if node is None:
            return None
        return "".join([t.text or "" for t in node.iter(_TEXT)])
    value = cell.find(_VALUE)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind in (None, "n") and cell.get("s") in date_styles:
        return date_text(value.text, first_day)
    return value.text.replace("T", " ") if kind == "d" else value.text


def _row_elements(book: zipfile.ZipFile) -> Iterator[Element]:
    """Row elements of the first sheet; each is dropped from the tree once it was read.

    The tree hangs below an element opened here, which makes it readable while
    it grows. That spares an event for every element within the rows.
    """
    builder = TreeBuilder()
    top = builder.start("top", {})
    parser = XMLParser(target=builder)
    data = None
    with book.open(_first_sheet_path(book)) as f:
        while piece := f.read(PIECE_BYTES):
            parser.feed(piece)
            if data is None:
                data = top.find(f"*/{_q(MAIN_NS, 'sheetData')}")
            if data is not None:
                # The last row may not be complete yet.
                done = data[:-1]
                del data[:-1]
                yield from done
    parser.close()
    if data is not None:
        yield from data


def sheet_rows(book: zipfile.ZipFile) -> Iterator[list[str | None]]:
    """Rows of the workbook's first sheet as lists of cell text."""
    strings = _shared_strings(book)
    dates = _date_styles(book), _first_day(book)
    for elem in _row_elements(book):
        if elem.tag != _ROW:
            continue
        row: list[str | None] = []
        for pos, cell in enumerate(elem.iter(_CELL)):
            idx = _column_index(cell.get("r", "").rstrip("0123456789"), pos)
            while len(row) <= idx:
                row.append(None)
            row[idx] = _cell_text(cell, strings, *dates) or None
        yield row


def archive_records(name: str, content: bytes, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Data rows of the first sheet of an archive's first workbook, in batches."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = first_workbook_member(archive, name)
        with zipfile.ZipFile(io.BytesIO(archive.read(member))) as book:
            rows = sheet_rows(book)
            header = next(rows, None)
            if header is None:
                return
            positions = {(h or "").strip(): i for i, h in enumerate(header)}
            picks = [positions.get(c) for c in columns]
            batch: list[list[str | None]] = []
            for row in rows:
                if row.count(None) == len(row):
                    continue
                batch.append([row[i] if i is not None and i < len(row) else None for i in picks])
                if len(batch) >= BATCH_ROWS:
                    yield pd.DataFrame(batch, columns=columns, dtype=object)
                    batch = []
            if batch:
                yield pd.DataFrame(batch, columns=columns, dtype=object)


def read_zip_workbooks(
    spark: SparkSession,
    location: str,
    columns: list[str] | None = None,
    glob: str = "*.zip",
) -> DataFrame:
    """Read every archive at ``location`` into text columns named ``columns``.

    Columns are matched by header name in the first row of the sheet; a
    header that is absent gives a NULL column. An archive without a
    workbook fails the job with :class:`MissingWorkbookError` naming it.
    """
    columns = list(SOURCE_COLUMNS if columns is None else columns)
    schema = ", ".join(f"`{c}` string" for c in columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from archive_records(path, content, columns)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "content")
    )
    return archives.mapInPandas(decode, schema)
