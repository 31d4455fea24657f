"""A small writer of XLSX files for tests: it uses every way in which a workbook can store a cell."""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def column_name(j: int) -> str:
    return (column_name(j // 26 - 1) if j >= 26 else "") + chr(65 + j % 26)


def text_xml(text: str) -> str:
    text = re.sub("_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", text)
    return f'<t xml:space="preserve">{escape(re.sub("[\x00-\x08\x0b-\x1f]", lambda m: f"_x{ord(m[0]):04X}_", text))}</t>'


def workbook(sheets: list[tuple[str, list[tuple[int, list[str | None]]]]]) -> bytes:
    """A workbook with named sheets of numbered rows.

    Whole numbers are stored as such or as formula results, other texts as shared or inline strings, in turn.
    """
    shared: list[str] = []

    def cell(i: int, j: int, value: str) -> str:
        at = f'r="{column_name(j)}{i + 1}"'
        if re.fullmatch("-?(0|[1-9][0-9]{0,14})", value) and value != "-0":
            return f"<c {at}>{'<f>1+1</f>' if j % 2 else ''}<v>{value}</v></c>"
        if (i + j) % 3 == 0:
            return f'<c {at} t="inlineStr"><is>{text_xml(value)}</is></c>'
        shared.append(f"<si>{text_xml(value)}</si>" if j % 2 else f"<si><r>{text_xml(value[:3])}</r><r>{text_xml(value[3:])}</r></si>")
        return f'<c {at} t="s"><v>{len(shared) - 1}</v></c>'

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        add = lambda path, body: file.writestr(path, f'<?xml version="1.0" encoding="UTF-8"?>{body}')
        names = []
        for n, (name, rows) in enumerate(sheets, 1):
            lines = [f'<row r="{i + 1}">{"".join(cell(i, j, v) for j, v in enumerate(cells) if v)}</row>' for i, cells in rows]
            add(f"xl/worksheets/sheet{n}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
            names.append(f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>')
        add("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{"".join(names)}</sheets></workbook>')
        add("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{"".join(shared)}</sst>')
        links = [f'<Relationship Id="rId{n}" Type="{LINKS}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in range(1, len(sheets) + 1)]
        links.append(f'<Relationship Id="texts" Type="{LINKS}/sharedStrings" Target="/xl/sharedStrings.xml"/>')
        add("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">{"".join(links)}</Relationships>')
        add("_rels/.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="book" Type="{LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
    return out.getvalue()
