"""Workbooks are read back as they were written, and broken ones are listed."""

from __future__ import annotations

import zipfile
from io import BytesIO

from lotwise.sources.workbooks import Workbook, scan_workbooks
from tests.workbook_files import workbook

SHEETS = [
    ("2019–20", [(0, ["Cars & <vans>"]), (2, [None, "812", "1,234", " 812.0 ", "é\tx\r\ny"]), (5, ["-7", "", "_x0041_", "n.a.", None, None])]),
    ("Empty", []),
    ("Wide", [(1, [None] * 30 + ["last"]), (3, ["12345678901234567890"])]),
]


def grid(rows, width):
    return {i: [v or None for v in cells[:width]] + [None] * (width - len(cells)) for i, cells in rows}


def test_every_kind_of_cell_comes_back(spark, scratch):
    with open(f"{scratch}/a b.xlsx", "wb") as f:
        f.write(workbook(SHEETS))
    with open(f"{scratch}/notes.xlsx", "wb") as f:
        f.write(b"not a workbook")
    whole = BytesIO(workbook(SHEETS))
    with zipfile.ZipFile(whole, "a") as file, zipfile.ZipFile(f"{scratch}/cut.xlsx", "w") as cut:
        for name in file.namelist():
            body = file.read(name)
            cut.writestr(name, body[: len(body) // 2] if name.endswith("sheet3.xml") else body)
    cells, unread = scan_workbooks(spark, scratch)
    found = {}
    for r in cells.collect():
        found.setdefault((r.doc_id, r.part, r.part_idx), {})[r.row_idx] = r.cells
    full = lambda rows, width, last: {i: grid(rows, width).get(i, [None] * width) for i in range(last + 1)}
    assert found == {
        ("a b.xlsx", "2019–20", 0): full(SHEETS[0][1], 5, 5),
        ("a b.xlsx", "Wide", 2): full(SHEETS[2][1], 31, 3),
    }
    reasons = {r.doc_id: r.reason for r in unread.collect()}
    assert set(reasons) == {"notes.xlsx", "cut.xlsx"} and "zip" in reasons["notes.xlsx"]


def test_numbers_read_as_people_write_them():
    book = Workbook(workbook([("s", [(0, ["1", "x"])])]))
    rewritten = BytesIO()
    with zipfile.ZipFile(rewritten, "w") as file:
        for name in book.files.namelist():
            body = book.files.read(name).decode()
            if name.endswith("sheet1.xml"):
                cells = "".join(f"<c><v>{v}</v></c>" for v in ("812.0", "8.12E2", "0.1", "-3", "1.5E-7"))
                body = body[: body.index("<row")] + f'<row>{cells}<c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><v>812.0</v></c></row></sheetData></worksheet>'
            file.writestr(name, body)
    assert list(Workbook(rewritten.getvalue()).rows()) == [("s", 0, 0, ["812", "812", "0.1", "-3", "1.5e-07", "TRUE", "#N/A", "812.0"])]
