"""Decoding spreadsheet workbooks (.xlsx) into text rows on the executors.

No spreadsheet library is needed: a workbook is a zip of XML parts. Each workbook is one row of
the ``binaryFile`` source, so workbooks decode in parallel, one per task slot, and only the
decoded rows leave the executors. The first sheet is read; its first row is the header and is
skipped; columns bind by position. Shared and inline strings are resolved, skipped cells become
NULL, and numbers (spreadsheet serial dates among them) keep their stored text, so the feed
parsers decide what they mean.
"""

from __future__ import annotations

import functools
import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{MAIN_NS}{tag}" for tag in ("row", "c", "v", "is", "t"))


@functools.lru_cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """All text of a string item, rich-text runs included."""
    if len(node) == 1 and node[0].tag == _TEXT:  # nearly every string
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rel_id = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def decode_workbook(content: bytes, width: int) -> list[tuple[int, list[str | None]]]:
    """(row number after the header, the first ``width`` cells as text) for each data row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN_NS}si")]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    out = []
    position = 0
    for row in sheet.iter(_ROW):
        position += 1
        number = int(row.get("r") or position)
        position = number
        cells: list[str | None] = [None] * width
        next_col = 0
        for c in row.iter(_CELL):
            ref = c.get("r")
            col = _column_index(ref.rstrip("0123456789")) if ref else next_col
            next_col = col + 1
            if col >= width:
                continue
            kind = c.get("t", "n")
            if kind == "inlineStr":
                node = c.find(_INLINE)
                value = _text(node) if node is not None else None
            else:
                value = c.findtext(_VALUE) or None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        if number > 1:
            out.append((number - 1, cells))
    return out


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every workbook: ``file_name``, ``row_no`` and ``columns`` as text."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(list(paths) if not isinstance(paths, str) else paths))
    return read_workbooks_from(files, columns)


def read_workbooks_from(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode the workbooks of a ``binaryFile`` DataFrame (batch or one micro-batch of a stream)."""
    columns = list(columns)
    named = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content")
    schema = ", ".join(["file_name string", "row_no bigint"] + [f"`{c}` string" for c in columns])

    types = pa.schema([("file_name", pa.string()), ("row_no", pa.int64()), *((c, pa.string()) for c in columns)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = [(name.as_py(), row_no, *cells) for row_no, cells in decode_workbook(content.as_py(), len(columns))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return named.mapInArrow(decode, schema)
