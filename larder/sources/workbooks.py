"""Uploaded spreadsheets (.xlsx) to one row per sheet row, parsed on the executors.

``read_workbook_files`` lists workbook files with Spark's ``binaryFile``
source (batch or streaming), skips paths through a ``checkpoints`` folder
and parses each file inside ``mapInArrow``: one task handles the files of
its partition and nothing is collected to the driver.  Output rows have the
shape the intake expects: ``source_file``, ``sheet_name``, ``row_number``
(the header is row 1), ``cells`` (``{header, value}`` in column order, a
missing cell giving a NULL value) and ``file_arrived_at``.

Cell values become text: shared and inline strings as written, booleans as
'true'/'false', numbers in their shortest form ('12', '12.5'), and numbers
in a date format as 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss'.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELLS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("header", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("file_arrived_at", T.TimestampType()),
])
BINARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def read_workbook_files(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of every sheet of every ``.xlsx`` file under ``path``."""
    reader = spark.readStream.schema(BINARY_SCHEMA) if streaming else spark.read
    reader = reader.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).where(~F.col("path").contains("checkpoints"))
    return files.select("path", "modificationTime", "content").mapInArrow(_parse_batches, CELLS_SCHEMA)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"source_file": [], "sheet_name": [], "row_number": [], "cells": [], "file_arrived_at": []}
        for path, arrived, content in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for sheet, number, cells in workbook_rows(content):
                rows["source_file"].append(path)
                rows["sheet_name"].append(sheet)
                rows["row_number"].append(number)
                rows["cells"].append(cells)
                rows["file_arrived_at"].append(arrived)
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("source_file", pa.string()), ("sheet_name", pa.string()), ("row_number", pa.int32()),
    ("cells", pa.list_(pa.struct([("header", pa.string()), ("value", pa.string())]))),
    ("file_arrived_at", pa.timestamp("us", tz="UTC")),
])


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list[dict]]]:
    """(sheet name, row number, cells) for every non-empty data row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared = _shared_strings(book) if "xl/sharedStrings.xml" in names else []
        date_styles = _date_styles(book) if "xl/styles.xml" in names else set()
        for sheet_name, part in _sheets(book):
            grid = _sheet_cells(book.read(part), shared, date_styles)
            if not grid:
                continue
            header_row = min(grid)
            headers = grid[header_row]
            columns = sorted(headers)
            for number in sorted(grid):
                if number == header_row:
                    continue
                values = grid[number]
                if not any(values.get(c) not in (None, "") for c in columns):
                    continue
                yield sheet_name, number, [{"header": headers[c], "value": values.get(c)} for c in columns]


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), part))
    return out


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", stripped)) and "general" not in stripped


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{_MAIN}numFmt")}
    xfs = root.find(f"{_MAIN}cellXfs")
    styles = set()
    for index, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            styles.add(index)
    return styles


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n


def _number_text(raw: str, as_date: bool) -> str:
    value = float(raw)
    if as_date:
        moment = _EXCEL_EPOCH + dt.timedelta(days=value)
        moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
        return moment.strftime("%Y-%m-%d") if value == int(value) else moment.strftime("%Y-%m-%d %H:%M:%S")
    return str(int(value)) if value.is_integer() and "e" not in raw.lower() and "." not in raw else repr(value)


def _sheet_cells(xml: bytes, shared: list[str], date_styles: set[int]) -> dict[int, dict[int, str | None]]:
    root = ElementTree.fromstring(xml)
    grid: dict[int, dict[int, str | None]] = {}
    for row in root.iter(f"{_MAIN}row"):
        number = int(row.get("r"))
        cells = grid.setdefault(number, {})
        for position, cell in enumerate(row.findall(f"{_MAIN}c"), start=1):
            ref = cell.get("r")
            column = _column_index(ref) if ref else position
            kind = cell.get("t", "n")
            v = cell.find(f"{_MAIN}v")
            if kind == "inlineStr":
                value = _text(cell.find(f"{_MAIN}is"))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "true" if v.text == "1" else "false"
            elif kind == "e":
                value = None
            elif kind in ("str", "d"):
                value = v.text
            else:
                value = _number_text(v.text, int(cell.get("s", "0")) in date_styles)
            cells[column] = value
    return {n: c for n, c in grid.items() if c}
