import csv
import os
import datetime as dt
import io

import pytest

from tablelens.sources import csv_lines, uploads, workbooks
from tablelens.functions.text import MISSING_TOKENS


def _lines(spark, files: dict[int, str], repeat: tuple = ()):
    rows = []
    for uid, content in files.items():
        for i, line in enumerate(content.split("\n")):
            rows.append((uid, i, line))
            if (uid, i) in repeat:
                rows.append((uid, i, line))
    return spark.createDataFrame(rows, csv_lines.LINE_SCHEMA)


def _python_csv_cells(content: str):
    """Brute force with Python's csv module: same header and missing-value rules."""
    records = list(csv.reader(io.StringIO(content)))
    header = records[0]
    names, seen = [], {}
    for pos, raw in enumerate(header):
        n = raw.strip() or f"_c{pos}"
        k = seen.get(n.lower(), 0) + 1
        seen[n.lower()] = k
        names.append(n if k == 1 else f"{n}_{k}")
    out = []
    for rno, rec in enumerate(records[1:], start=1):
        for pos, name in enumerate(names):
            v = rec[pos] if pos < len(rec) else None
            out.append((rno, pos, name, None if v in MISSING_TOKENS else v))
    return sorted(out, key=repr)


# made-up CSV files for the test: quoted commas, doubled quotes, a quoted newline,
# blank and repeated header names, short records and missing-value tokens
FILES = {
    1: 'Order Date, Region ,Units,units,,x\n2024-01-01,"North, upper",3,NA,a,b\n'
       '2024-01-02,"say ""hi""\nthere",,"",c\n2024-01-03,N/A',
    2: "a,b\n1,2\n3,4\n5,6",
    3: "only",
}


def test_csv_cells_match_python_csv(spark):
    df = _lines(spark, FILES, repeat=((2, 1),))
    got = csv_lines.parse_csv_cells(df).collect()
    for uid, content in FILES.items():
        mine = sorted([(r["record_no"], r["position"], r["column_name"], r["value"]) for r in got if r["upload_id"] == uid], key=repr)
        assert mine == _python_csv_cells(content), uid


def test_header_names(spark):
    recs = csv_lines.assemble_records(_lines(spark, {1: FILES[1]}))
    names = [r["column_name"] for r in csv_lines.header_cells(recs).orderBy("position").collect()]
    assert names == ["Order Date", "Region", "Units", "units_2", "_c4", "x"]


def test_running_total_crosses_blocks(spark):
    df = spark.createDataFrame([(1, i, 1) for i in range(50)] + [(2, i, 2) for i in range(7)], "k long, o long, v long")
    got = {(r["k"], r["o"]): r["t"] for r in csv_lines.running_total(df, "k", "o", "v", "t", block=4).collect()}
    assert got[(1, 49)] == 50 and got[(1, 3)] == 4 and got[(1, 4)] == 5 and got[(2, 6)] == 14


def test_workbook_cells(spark):
    cells = [
        (1, 0, 0, 0, "s", " Day "), (1, 0, 0, 1, "s", "Qty"), (1, 0, 0, 2, "s", "Ok"),
        (1, 0, 1, 0, "d", "45321"), (1, 0, 1, 1, "n", "3"), (1, 0, 1, 2, "b", "1"), (1, 0, 1, 5, "s", "no header"),
        (1, 0, 2, 0, "d", "2024-01-02"), (1, 0, 2, 2, "e", "#DIV/0!"),
        (1, 1, 0, 0, "s", "notes"), (1, 1, 1, 0, "s", "second sheet"),
        (2, 0, 0, 0, "inlineStr", "only header"),
    ]
    df = spark.createDataFrame(cells, "upload_id long, sheet_no int, row_no int, col_no int, kind string, text string")
    got = sorted(tuple(r) for r in workbooks.parse_workbook_cells(df).collect())
    assert got == [
        (1, 1, 0, "Day", str(dt.date(1899, 12, 30) + dt.timedelta(days=45321))), (1, 1, 1, "Qty", "3"), (1, 1, 2, "Ok", "true"),
        (1, 2, 0, "Day", "2024-01-02"), (1, 2, 1, "Qty", None), (1, 2, 2, "Ok", None),
    ]


def test_routing(spark):
    names = ["a.csv", "B.CSV ", "c.xlsx", "d.XLSX", "e.xls", "f.csv.gz", "g", "h.Csv"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "upload_id long, file_name string")
    got = [r["reader"] for r in uploads.route(df).orderBy("upload_id").collect()]
    assert got == ["csv", "csv", "xlsx", "xlsx", None, None, None, "csv"]


def test_merge_current_rows_upserts_by_file(spark, scratch):
    t = dt.datetime
    ups = [(1, "f.csv", "u", t(2024, 1, 1)), (2, "g.csv", "u", t(2024, 1, 1))]
    rows = [(1, 1, "a"), (1, 1, "a"), (2, 1, "b")]
    up_schema = "upload_id long, file_name string, uploader string, received_at timestamp_ntz"
    row_schema = "upload_id long, line_no long, v string"
    first = uploads.merge_current_rows(spark, spark.createDataFrame(ups, up_schema), spark.createDataFrame(rows, row_schema), scratch)
    assert sorted(tuple(r) for r in first.collect()) == [(1, 1, "a"), (1, 1, "a"), (2, 1, "b")]
    # a later send of f.csv (with padding) replaces upload 1; g.csv's new send has no rows at all
    ups2 = ups + [(3, " f.csv ", "u", t(2024, 2, 1)), (4, "g.csv", "u", t(2024, 2, 1))]
    rows2 = rows + [(3, 1, "c")]
    second = uploads.merge_current_rows(spark, spark.createDataFrame(ups2, up_schema), spark.createDataFrame(rows2, row_schema), scratch)
    assert sorted(tuple(r) for r in second.collect()) == [(3, 1, "c")]
    again = uploads.merge_current_rows(spark, spark.createDataFrame(ups2, up_schema), spark.createDataFrame(rows2, row_schema), scratch)
    assert sorted(tuple(r) for r in again.collect()) == [(3, 1, "c")]
    assert sorted(tuple(r) for r in uploads.read_current_rows(spark, scratch).collect()) == [(3, 1, "c")]


def test_current_upload_ties_go_to_larger_id(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(5, "f", "u", t), (9, "f", "u", t)], "upload_id long, file_name string, uploader string, received_at timestamp_ntz")
    assert [r["upload_id"] for r in uploads.current_uploads(df).collect()] == [9]


def test_upload_without_line_zero_has_no_header_or_cells(spark):
    rows = [(7, 1, "a,b"), (7, 2, "1,2"), (8, 0, "x"), (8, 1, "5")]
    df = spark.createDataFrame(rows, csv_lines.LINE_SCHEMA)
    recs = csv_lines.assemble_records(df)
    assert [r["upload_id"] for r in csv_lines.header_cells(recs).collect()] == [8]
    assert sorted(tuple(r) for r in csv_lines.parse_csv_cells(df).collect()) == [(8, 1, 0, "x", "5")]


def test_csv_ingestion_matches_python_csv_on_stored_uploads(spark, tables_root):
    import pandas as pd
    from tablelens.plans import uploads as upload_jobs
    sf = os.path.join(tables_root, "sf0.001")
    lines = pd.read_parquet(os.path.join(sf, "upload_lines.parquet")).drop_duplicates(["upload_id", "line_no"])
    known = set(pd.read_parquet(os.path.join(sf, "uploads.parquet"))["upload_id"])
    expected = []
    for uid, part in lines.groupby("upload_id"):
        part = part.sort_values("line_no")
        if uid not in known or part["line_no"].iloc[0] != 0:
            continue
        expected += [(uid, *cell) for cell in _python_csv_cells("\n".join(part["line"]))]
    got = [tuple(r) for r in upload_jobs.ingest_csv_uploads(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_workbook_ingestion_matches_plain_python_on_stored_cells(spark, tables_root):
    import pandas as pd
    from tablelens.plans import uploads as upload_jobs
    sf = os.path.join(tables_root, "sf0.001")
    cells = pd.read_parquet(os.path.join(sf, "sheet_cells.parquet"))
    cells = cells[cells["sheet_no"] == 0]
    expected = []
    for uid, part in cells.groupby("upload_id"):
        header = {int(r.col_no): r.text.strip() for r in part[part["row_no"] == 0].itertuples()}
        by_cell = {(int(r.row_no), int(r.col_no)): (r.kind, r.text) for r in part.itertuples()}
        for row_no in sorted({int(r) for r in part["row_no"] if r >= 1}):
            for col_no, name in header.items():
                kind, text = by_cell.get((row_no, col_no), (None, None))
                if kind == "e":
                    text = None
                elif kind == "d" and text is not None and text.isdigit():
                    text = str(dt.date(1899, 12, 30) + dt.timedelta(days=int(text)))
                elif kind == "b":
                    text = {"1": "true", "0": "false"}.get(text, text)
                expected.append((uid, row_no, col_no, name, text))
    got = [tuple(r) for r in upload_jobs.ingest_workbooks(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_empty_first_fields_long_fields_and_taken_names(spark):
    long = "q" * 1_000_000
    content = {1: f',a,a_2,a,A\n,b,c\n"{long}",""\n,\n', 2: "a,b\n,\n,,"}
    got = csv_lines.parse_csv_cells(_lines(spark, content)).orderBy("upload_id", "record_no", "position").collect()
    assert [r["column_name"] for r in got[:5]] == ["_c0", "a", "a_2", "a_3", "A_4"]
    values = {(r["upload_id"], r["record_no"]): [] for r in got}
    for r in got:
        values[r["upload_id"], r["record_no"]].append(r["value"])
    none = [None] * 5
    assert values == {(1, 1): [None, "b", "c", None, None], (1, 2): [long, *none[1:]], (1, 3): none, (1, 4): none, (2, 1): [None] * 2, (2, 2): [None] * 2}


UPLOADS = "upload_id long, file_name string, uploader string, received_at timestamp_ntz"


def test_current_rows_survive_a_stopped_run_and_take_late_rows(spark, scratch):
    table = f"{scratch}/table"
    sent = spark.createDataFrame([(1, "f.csv", "u", dt.datetime(2024, 1, 1)), (2, "g.csv", "u", dt.datetime(2024, 1, 1))], UPLOADS)
    rows = [(1, "a"), (1, "b"), (2, "c")]
    merge = lambda rows: sorted(tuple(r) for r in uploads.merge_current_rows(spark, sent, spark.createDataFrame(rows, "upload_id long, v string"), table).collect())
    assert merge(rows) == rows
    # made-up remains of a run that stopped before its commit
    spark.createDataFrame([(1, "stray")], "upload_id long, v string").write.parquet(f"{table}/rows/batch=v2-stopped")
    spark.createDataFrame([(1, 1, "v2-stopped")], "upload_id long, n_rows long, batch string").write.parquet(f"{table}/manifest/v2-stopped")
    assert sorted(tuple(r) for r in uploads.read_current_rows(spark, table).collect()) == rows
    assert merge(rows) == rows
    assert merge([*rows, (2, "late")]) == [*rows, (2, "late")]
    assert merge([*rows, (2, "late")]) == [*rows, (2, "late")]


def test_only_a_missing_table_counts_as_new(spark, scratch):
    os.makedirs(f"{scratch}/table/commits")
    with open(f"{scratch}/table/commits/part-0.parquet", "w") as damaged:
        damaged.write("not a table; deliberately damaged for the test")
    sent = spark.createDataFrame([(1, "f.csv", "u", dt.datetime(2024, 1, 1))], UPLOADS)
    with pytest.raises(Exception, match="parquet|Parquet"):
        uploads.merge_current_rows(spark, sent, spark.createDataFrame([(1, "a")], "upload_id long, v string"), f"{scratch}/table")
    with pytest.raises(FileNotFoundError):
        uploads.read_current_rows(spark, f"{scratch}/none")
