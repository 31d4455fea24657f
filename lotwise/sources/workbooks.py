"""Reader for folders of XLSX workbooks: the stored value of every cell, as one table of sheet rows."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import stored

CELLS = "doc_id STRING, part STRING, part_idx INT, row_idx INT, cells ARRAY<STRING>"
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, RuntimeError, OSError)
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")  # how a workbook writes characters that XML cannot hold


def _name(element: ElementTree.Element) -> str:
    """An element's name without its namespace, of which there are several."""
    return element.tag.rpartition("}")[2]


def _plain(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _said(element: ElementTree.Element) -> str:
    """The text of a shared or inline string: its runs joined, without the reading aids for Japanese."""
    runs = [element, *[child for child in element if _name(child) == "r"]]
    return "".join([_plain(t.text or "") for run in runs for t in run if _name(t) == "t"])


def _number(text: str) -> str:
    """A stored number as people write it: 812 for 812.0 or 8.12E2."""
    if text.lstrip("-").isdigit():
        return text
    value = float(text)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _column(reference: str) -> int:
    """The column of a cell reference such as BC12, from 0."""
    n = 0
    for c in reference:
        if c.isdigit():
            break
        n = 26 * n + ord(c.upper()) - 64
    return n - 1


class Workbook:
    """The sheets of one workbook. Sheets are read row by row, so memory does not grow with their length."""

    def __init__(self, content: bytes):
        self.files = zipfile.ZipFile(io.BytesIO(content))
        links = {k: v for e in self._elements("_rels/.rels", "Relationship") for k, v in [(e.get("Type", "").rpartition("/")[2], e.get("Target"))]}
        self.book = links["officeDocument"].lstrip("/")
        folder, file = posixpath.split(self.book)
        self.links = {
            e.get("Id"): (e.get("Type", "").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, e.get("Target", ""))).lstrip("/"))
            for e in self._elements(posixpath.join(folder, "_rels", f"{file}.rels"), "Relationship")
        }
        shared = [path for kind, path in self.links.values() if kind == "sharedStrings"]
        self.shared = [_said(e) for path in shared for e in self._elements(path, "si")]

    def _elements(self, path: str, name: str) -> Iterator[ElementTree.Element]:
        """The elements called ``name`` in a file of the workbook, each forgotten once the next one is asked for."""
        with self.files.open(path) as file:
            above = []
            for event, element in ElementTree.iterparse(file, ("start", "end")):
                if event == "start":
                    above.append(element)
                    continue
                above.pop()
                if _name(element) == name:
                    yield element
                    above[-1].remove(element)

    def sheets(self) -> list[tuple[int, str, str]]:
        """The place, name and file of each sheet of cells, in the order of the tabs."""
        found = []
        for i, sheet in enumerate(list(self._elements(self.book, "sheet"))):
            link = next(v for k, v in sheet.attrib.items() if k.rpartition("}")[2] == "id")
            kind, path = self.links[link]
            if kind == "worksheet":
                found.append((i, sheet.attrib["name"], path))
        return found

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind, stored_value = cell.get("t", "n"), None
        for child in cell:
            if _name(child) == "is":
                stored_value = _said(child)
            elif _name(child) == "v":
                stored_value = child.text or ""
                if stored_value and kind == "s":
                    stored_value = self.shared[int(stored_value)]
                elif stored_value and kind == "n":
                    stored_value = _number(stored_value)
                elif kind == "b":
                    stored_value = {"1": "TRUE", "0": "FALSE"}.get(stored_value, stored_value)
                elif kind == "str":
                    stored_value = _plain(stored_value)
        return stored_value or None

    def filled(self, path: str) -> Iterator[tuple[int, dict[int, str]]]:
        """The number of each row with a value, and its values by column."""
        at = -1
        for row in self._elements(path, "row"):
            at = int(row.get("r", at + 2)) - 1
            values, column = {}, -1
            for cell in row:
                if _name(cell) == "c":
                    column = _column(cell.get("r")) if cell.get("r") else column + 1
                    if (value := self._value(cell)) is not None:
                        values[column] = value
            if values:
                yield at, values

    def rows(self) -> Iterator[tuple[str, int, int, list[str | None]]]:
        """Each sheet's name and place with its rows, down and across to its last values; gaps are null."""
        sheets = self.sheets()
        # A first pass finds how wide each sheet is, and any damage before a row is given out.
        widths = [max((max(values) + 1 for _, values in self.filled(path)), default=0) for _, _, path in sheets]
        for (place, name, path), width in zip(sheets, widths):
            done = 0
            for at, values in self.filled(path):
                yield from ((name, place, i, [None] * width) for i in range(done, at))
                yield name, place, at, [values.get(j) for j in range(width)]
                done = at + 1


def _read(files: Iterable) -> Iterator[tuple]:
    for file in files:
        try:
            for row in Workbook(bytes(file.content)).rows():
                yield file.doc_id, *row, None
        except BROKEN as error:
            yield file.doc_id, None, None, None, None, f"{type(error).__name__}: {error}"


def scan_workbooks(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All sheet rows of the workbooks in ``folder``, and the files that cannot be read.

    The first table has the columns of ``CELLS``: ``doc_id`` is the file's name, ``part`` and ``part_idx`` are a sheet's name
    and place, and ``cells`` holds its values as text, null where empty. Formulas give their stored result, whole numbers have no
    decimals, and texts are as typed. The second has ``doc_id`` and ``reason``. A broken file gives no rows and stops no other.
    """
    files = spark.read.format("binaryFile").load(folder)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("doc_id"), "content")
    # Through an RDD, files reach Python in batches bounded by bytes. Arrow would put thousands of whole files in one.
    found = spark.createDataFrame(named.rdd.mapPartitions(_read), f"{CELLS}, reason STRING", verifySchema=False)
    scanned = stored(found, "workbooks")
    return scanned.where("reason is null").drop("reason"), scanned.where("reason is not null").select("doc_id", "reason")
