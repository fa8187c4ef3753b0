"""Bulk ingest of spreadsheet workbooks (.xlsx) into a cell table.

Spark has no workbook source, so each workbook file is read as one binary
row and parsed on the executors with the standard library (an .xlsx file is
a zip of XML parts).  The unit of work is one workbook; any number of files
spread over the cluster.  Output rows are ``(file, sheet, row_no, col_no,
value)`` with zero-based positions and the cell's text: shared and inline
strings as written, numbers as written, date-formatted numbers as
``YYYY-MM-DD HH:MM:SS``.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The parser runs in Python workers; ship this module's code with the task
# instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "file string, sheet string, row_no int, col_no int, value string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = _dt.datetime(1899, 12, 30)
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for f in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
        custom[int(f.get("numFmtId"))] = any(c in code for c in "dy") or ("m" in code and "h" not in code)
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def parse_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(sheet, row_no, col_no, value)`` for every non-empty cell of a workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = z.namelist()
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(z)
    rels = {r.get("Id"): r.get("Target") for r in
            ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iterfind("p:Relationship", _NS)}
    for s in ET.fromstring(z.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS):
        name = s.get("name")
        if sheet is not None and name != sheet:
            continue
        target = rels[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        for c in ET.fromstring(z.read(part)).iter(f"{{{_NS['m']}}}c"):
            m = _REF.fullmatch(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else ""
            elif v is None:
                continue
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind is None and int(c.get("s", "0")) in dates:
                value = (_EPOCH + _dt.timedelta(days=float(v.text))).strftime("%Y-%m-%d %H:%M:%S")
            else:
                value = v.text or ""
            yield name, int(m.group(2)) - 1, _col_index(m.group(1)), value


def read_workbook_cells(spark: SparkSession, path: str, sheet: str | None = None,
                        glob: str = "*.xlsx") -> DataFrame:
    """Cells of every workbook matching ``glob`` under ``path`` (one sheet, or all when None)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for p, content in zip(b["path"], b["content"]):
                out.extend((p, *cell) for cell in parse_workbook(bytes(content), sheet))
            yield pd.DataFrame(out, columns=["file", "sheet", "row_no", "col_no", "value"])

    return files.mapInPandas(parse, CELL_SCHEMA)
