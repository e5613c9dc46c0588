import os
import zipfile

import pytest

from tablelens.sources import files

# A made-up CSV: a numeric column with a missing token, a text column with a doubled quote and a
# quoted line break, a boolean column and a mixed column.
CSV = 'a,b,c,d\n1,"say ""hi""\nthere",True,x\nNA,plain,false,2\n3,,TRUE,3.5\n'


def test_read_csv_files_types_strictly(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w") as f:
        f.write(CSV)
    df = files.read_csv_files(spark, path, multi_line=True)
    assert dict(df.dtypes) == {"a": "bigint", "b": "string", "c": "boolean", "d": "string"}
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([(1, 'say "hi"\nthere', True, "x"), (None, "plain", False, "2"), (3, None, True, "3.5")], key=repr)


def test_infer_types_double_and_empty(spark):
    df = spark.createDataFrame([("1", None, "1e3"), ("2.5", None, "-inf")], "x string, e string, y string")
    assert files.infer_types(df) == {"x": "double", "e": "double", "y": "double"}


def _xlsx(path, third="Name"):
    """Write a minimal made-up workbook: shared and inline strings, a skipped cell, a date cell, a second sheet."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns}><sheets><sheet name="Sales" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Day</t></si><si><t>Qty</t></si><si><t>{third}</t></si>'
                                           f'<si><r><t>Ali</t></r><r><t>ce</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2" s="1"><v>45292</v></c><c r="B2"><v>3</v></c><c r="C2" t="s"><v>3</v></c></row>'
                   '<row r="3"><c r="A3" s="1"><v>45293</v></c><c r="C3" t="inlineStr"><is><t>Bob</t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')


def test_workbook_cells_and_first_sheet(spark, scratch):
    path = os.path.join(scratch, "book.xlsx")
    _xlsx(path)
    cells = sorted(tuple(r)[1:] for r in files.read_workbook_cells(spark, scratch).collect())
    assert (0, 1, 0, "d", "45292") in cells and (0, 1, 2, "s", "Alice") in cells and (0, 2, 2, "inlineStr", "Bob") in cells
    assert (1, 0, 0, "inlineStr", "note") in cells
    table = files.read_workbooks(spark, scratch)
    rows = sorted((r["row_no"], r["Day"], r["Qty"], r["Name"]) for r in table.collect())
    assert rows == [(1, "2024-01-01", 3, "Alice"), (2, "2024-01-02", None, "Bob")]


def test_equal_headers_stay_apart(spark, scratch):
    _xlsx(os.path.join(scratch, "book.xlsx"), third="qty ")
    rows = sorted((r["row_no"], r["Qty"], r["qty_2"]) for r in files.read_workbooks(spark, scratch).collect())
    assert rows == [(1, 3, "Alice"), (2, None, "Bob")]


def test_load_file_by_suffix(spark, scratch):
    path = os.path.join(scratch, "UP.CSV")
    with open(path, "w") as f:
        f.write("a\n1\n")
    assert [r[0] for r in files.load_file(spark, path + " ").collect()] == [1]
    with pytest.raises(ValueError):
        files.load_file(spark, os.path.join(scratch, "x.txt"))
    with pytest.raises(ValueError):
        files.load_file(spark, os.path.join(scratch, "old.xls"))
