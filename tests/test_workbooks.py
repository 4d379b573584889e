import datetime as dt
import os
import zipfile
from larder.sources.workbooks import workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    if kind == "bool":
        return f'<c r="{ref}" t="b"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def make_workbook(path, sheets, shared):
    """Writes a minimal made-up .xlsx: sheets is {name: {row: {col_letter: (kind, value)}}}."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   f"</Relationships>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    f"</cellXfs></styleSheet>")
        for i, (name, rows) in enumerate(sheets.items(), 1):
            body = "".join(f'<row r="{r}">' + "".join(_cell(f"{c}{r}", v) for c, v in sorted(cells.items()))
                           + "</row>" for r, cells in sorted(rows.items()))
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


SHARED = [" ProductID ", "ProductName", "StartDate", "Milk 1 L", "{DeleteFlag}", "Margin %"]
SHEETS = {
    "Updates": {
        1: {"A": ("s", 0), "B": ("s", 1), "C": ("s", 2), "D": ("s", 4)},
        2: {"A": ("inline", "P1"), "B": ("s", 3), "C": ("date", 45757), "D": ("bool", 0)},
        3: {"A": ("inline", "P2"), "C": ("inline", "2025-04-02")},
        4: {},
    },
    "More": {
        1: {"A": ("inline", "ProductID"), "B": ("s", 5)},
        2: {"A": ("inline", "P3"), "B": ("n", "12.5")},
    },
}


def test_workbook_rows_parse_cells(tmp_path):
    path = tmp_path / "w.xlsx"
    make_workbook(path, SHEETS, SHARED)
    rows = list(workbook_rows(path.read_bytes()))
    assert rows[0] == ("Updates", 2, [{"header": " ProductID ", "value": "P1"},
                                      {"header": "ProductName", "value": "Milk 1 L"},
                                      {"header": "StartDate", "value": "2025-04-10"},
                                      {"header": "{DeleteFlag}", "value": "false"}])
    assert rows[1][2][1] == {"header": "ProductName", "value": None}
    assert [r[:2] for r in rows] == [("Updates", 2), ("Updates", 3), ("More", 2)]
    assert rows[2][2] == [{"header": "ProductID", "value": "P3"}, {"header": "Margin %", "value": "12.5"}]
