"""Rows of a named sheet read from many spreadsheet workbooks (.xlsx).

Workbooks are zip archives of XML parts. They are listed and read by a
``binaryFile`` scan, and each file is parsed on an executor with the standard
library (``zipfile`` and ``xml.etree``) inside ``mapInPandas``: one task reads
a group of whole files, nothing passes through the driver. Every cell is
returned as text, tagged with its file, sheet and sheet row number; typing,
key checks and deduplication are ordinary DataFrame steps afterwards.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def ship_by_value(module) -> None:
    """Send this module's functions to executors by value, so that workers
    need only the standard library and pandas, not this package."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _sheet_path(book: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
    for s in wb.findall("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            target = targets.get(s.get(f"{{{NS['r']}}}id"), "")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of every row of ``sheet``; empty if the sheet is absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        path = _sheet_path(book, sheet)
        if path is None or path not in book.namelist():
            return []
        shared = _shared_strings(book)
        root = ElementTree.fromstring(book.read(path))
    out = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", NS):
            col = _column_index(_CELL_REF.match(c.get("r")).group(1))
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def _parser(sheet: str, columns: Sequence[str]):
    wanted = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header_row, header = rows[0]
                position: dict[str, int] = {}
                for i, name in enumerate(header):
                    if name is not None and name.strip() not in position:
                        position[name.strip()] = i
                if any(c not in position for c in wanted):
                    continue
                for number, cells in rows[1:]:
                    values = [cells[position[c]] if position[c] < len(cells) else None for c in wanted]
                    records.append([path, sheet, number, *values])
            yield pd.DataFrame(records, columns=["path", "sheet", "row_number", *wanted])
    return parse


def read_sheet(spark: SparkSession, folder: str, sheet: str, columns: Sequence[str], key: str,
               glob: str = "*.xlsx") -> DataFrame:
    """Rows of ``sheet`` from every workbook under ``folder``.

    Workbooks whose sheet is missing or lacks a wanted column are skipped; a
    header repeated in the sheet takes its first occurrence; rows without a
    ``key`` (template rows) are dropped. Each row carries its file name, sheet
    and sheet row number; cells are text.
    """
    ship_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).load(folder).select("path", "content")
    schema = "path string, sheet string, row_number int, " + ", ".join(f"`{c}` string" for c in columns)
    rows = files.mapInPandas(_parser(sheet, columns), schema)
    return rows.filter(F.col(f"`{key}`").isNotNull() & (F.trim(F.col(f"`{key}`")) != "")) \
        .withColumn("source_file", F.element_at(F.split("path", "/"), -1)).drop("path")
