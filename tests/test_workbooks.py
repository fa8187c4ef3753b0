"""The workbook parser on a small .xlsx assembled here with shared strings and a date cell."""

import io
import os
import zipfile

from ledgerspark.sources.workbooks import parse_workbook, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="RU" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Account</t></si>'
                   '<si><r><t>Split </t></r><r><t>Label</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="B5" t="s"><v>1</v></c>'
                   '<c r="AA5" s="1"><v>45688</v></c></row>'
                   '<row r="6"><c r="A6" t="inlineStr"><is><t> 100 </t></is></c><c r="B6"><v>2.5</v></c>'
                   '<c r="C6"/></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="b"><v>1</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_parse_cells():
    got = sorted(parse_workbook(_xlsx()))
    assert got == sorted([("RU", 4, 0, "Account"), ("RU", 4, 1, "Split Label"), ("RU", 4, 26, "2025-01-31 00:00:00"),
                          ("RU", 5, 0, " 100 "), ("RU", 5, 1, "2.5"), ("Notes", 0, 0, "TRUE")])
    assert all(s == "RU" for s, *_ in parse_workbook(_xlsx(), "RU"))


def test_read_many_files(spark, scratch_dir):
    for name in ("a/one.xlsx", "b/two.xlsx"):
        os.makedirs(os.path.join(scratch_dir, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(_xlsx())
    cells = read_workbook_cells(spark, scratch_dir, sheet="RU")
    assert cells.count() == 10
    assert cells.select("file").distinct().count() == 2
