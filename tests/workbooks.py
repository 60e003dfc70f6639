"""Build small Office Open XML workbooks for tests, with fixed zip timestamps."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

FIXED = (2024, 1, 1, 0, 0, 0)
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _letters(col: int) -> str:
    out = ""
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def cell_xml(ref: str, value, shared: list[str]) -> str:
    """One <c> element: str (shared), ('inline', s), bool, ('error', s), ('date', serial), ('iso', text),
    ('formula', f, cached), ('rich', [runs]) or a number."""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    if isinstance(value, tuple):
        kind = value[0]
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[1])}</t></is></c>'
        if kind == "error":
            return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
        if kind == "date":
            return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
        if kind == "iso":
            return f'<c r="{ref}" t="d"><v>{value[1]}</v></c>'
        if kind == "formula":
            return f'<c r="{ref}"><f>{escape(value[1])}</f><v>{value[2]}</v></c>'
        if kind == "rich":
            shared.append(value[1])
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def build_workbook(sheets: dict[str, dict[tuple[int, int], object]], date1904: bool = False) -> bytes:
    """Workbook bytes from {sheet name: {(row, col): value}} (1-based rows and columns)."""
    shared: list[str | list] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            rows.setdefault(r, []).append(cell_xml(f"{_letters(c)}{r}", v, shared))
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    items = []
    for s in shared:
        if isinstance(s, list):
            items.append("<si>" + "".join(f"<r><t>{escape(t)}</t></r>" for t in s) + "</si>")
        else:
            items.append(f'<si><t xml:space="preserve">{escape(s)}</t></si>')
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{"".join(items)}</sst>'
    sheet_list = "".join(
        f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}">{pr}<sheets>{sheet_list}</sheets></workbook>'
    )
    n = len(sheets)
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, n + 1)
    )
    rels += f'<Relationship Id="rId{n + 1}" Type="{RELS}/styles" Target="styles.xml"/>'
    rels += f'<Relationship Id="rId{n + 2}" Type="{RELS}/sharedStrings" Target="sharedStrings.xml"/>'
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{pkg}">{rels}</Relationships>'
    parts["_rels/.rels"] = (
        f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" '
        f'Type="{RELS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
        '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(zipfile.ZipInfo(name, FIXED), text)
    return buf.getvalue()
