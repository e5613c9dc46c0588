"""Typed sheets, the sales table of all uploads and per-upload profiles against plain computations.

All uploads, names and figures here are made up for the tests.
"""

import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablelens.operators import group_profiles, restatements
from tablelens.plans import uploads
from tablelens.sources import sales, sheet_tables

CELLS = "upload_id long, sheet_no int, row_no int, col_no int, kind string, text string"


def sheet(upload_id, rows):
    """Cells of one first sheet: {row: {column: (kind, text)}}."""
    return [(upload_id, 0, r, c, *cell) for r, cells in rows.items() for c, cell in cells.items()]


@pytest.fixture(scope="module")
def books(spark):
    texts = lambda *names: {i: ("s", n) for i, n in enumerate(names) if n is not None}
    one = sheet(1, {
        0: texts(" Units", "units ", None, "Day", "Ok", "Mixed", "Total", "Void", "  "),
        1: {0: ("n", "3"), 1: ("s", "2.5"), 2: ("n", "7"), 3: ("d", "45292"), 4: ("b", "1"), 5: ("d", "45292"), 6: ("n", "3.0"), 8: ("e", "#DIV/0!")},
        2: {0: ("s", "NA"), 1: ("n", "1e3"), 3: ("d", "45292.75"), 4: ("b", "0"), 5: ("n", "4"), 6: ("n", "-2e2")},
        5: {3: ("d", "2024-01-05T10:00:01.5"), 6: ("s", "9007199254740993")},
    })
    two = sheet(2, {0: texts("Units"), 1: {0: ("s", "many")}}) + [(2, 1, 1, 0, "s", "a note on a second sheet")]
    return spark.createDataFrame(one + two + sheet(3, {0: texts("only", "headers")}), CELLS).repartition(3)


def test_sheets_are_typed_each_on_its_own(spark, books):
    cells = sheet_tables.sheet_cells(sheet_tables.typed_sheets(books)).collect()
    columns = {(r["upload_id"], r["col_no"]): (r["column_name"], r["data_type"]) for r in cells}
    assert columns == {
        (1, 0): ("Units", "bigint"), (1, 1): ("units_2", "double"), (1, 2): ("_c2", "bigint"), (1, 3): ("Day", "timestamp"), (1, 4): ("Ok", "boolean"),
        (1, 5): ("Mixed", "string"), (1, 6): ("Total", "bigint"), (1, 7): ("Void", "string"), (1, 8): ("_c8", "string"), (2, 0): ("Units", "string")}
    value = {(r["upload_id"], r["row_no"], r["col_no"]): [r[v] for v in sheet_tables.TYPES.values() if r[v] is not None] for r in cells}
    assert len(cells) == 3 * 9 + 1 == len(value)
    assert [value[1, r, 3] for r in (1, 2, 5)] == [[datetime(2024, 1, 1)], [datetime(2024, 1, 1, 18)], [datetime(2024, 1, 5, 10, 0, 1, 500_000)]]
    assert [value[1, r, 6] for r in (1, 2, 5)] == [[3], [-200], [9007199254740993]]
    assert value[1, 1, 5] == ["2024-01-01"] and value[1, 2, 0] == [] == value[1, 1, 8] and value[1, 2, 4] == [False]


def test_each_sheet_becomes_a_table_of_its_own(spark, books, scratch):
    sheets = sheet_tables.typed_sheets(books)
    for _ in range(2):  # a second run writes the same files again
        listed = sheet_tables.write_sheet_tables(sheets, scratch).collect()
    assert sum(r["n_rows"] for r in listed) == 4 and {r["upload_id"] for r in listed} == {1, 2}
    tables = [pq.ParquetFile(r["path"]).read() for r in listed if r["upload_id"] == 1]
    assert tables[0].schema.names == ["row_no", "Units", "units_2", "_c2", "Day", "Ok", "Mixed", "Total", "Void", "_c8"]
    assert sorted((r, u) for t in tables for r, u in zip(t["row_no"].to_pylist(), t["Units"].to_pylist())) == [(1, 3), (2, None), (5, None)]
    assert all(os.path.dirname(r["path"]).endswith(f"upload_id={r['upload_id']}") for r in listed)


def test_records_of_different_files_share_one_table(spark):
    days = ["Order Date", " revenue ", "Units", "units", "Extra"]
    rows = [
        ("csv", 1, 1, days, ["3/4/2024", " 10.5 ", "1", "9", "x"]), ("csv", 1, 2, days, ["13/4/2024", "1,000", "2", None, "x"]),
        ("csv", 1, 3, days, ["13/4/2024", "1,000", "2", None, "x "]),  # equal to the row before once trimmed
        ("csv", 1, 4, days, ["13/4/2024", "1,000", "2", None, "y"]), ("csv", 1, 5, days, [None] * 5),
        ("split", 1, 1, ["order_date", "region"], ["3/4/2024", "nan"]), ("split", 1, 2, ["order_date", "region"], ["2024-02-30", "North"]),
        ("xlsx", 2, 1, ["Region"], ["East"]),
    ]
    records = spark.createDataFrame(rows, "source string, upload_id long, row_no long, columns array<string>, values array<string>")
    table, failed = sales.typed_sales(records.repartition(3))
    got = sorted((r["source"], r["row_no"], r["order_date"], r["units"], r["revenue"], r["region"]) for r in table.collect())
    assert got == [
        ("csv", 1, datetime(2024, 4, 3), 1.0, 10.5, None), ("csv", 2, datetime(2024, 4, 13), 2.0, None, None), ("csv", 4, datetime(2024, 4, 13), 2.0, None, None),
        ("split", 1, datetime(2024, 3, 4), None, None, None), ("split", 2, None, None, None, "North"), ("xlsx", 1, None, None, None, "East")]
    assert sorted(map(tuple, failed.collect())) == [("csv", 1, 2, "revenue", "1,000"), ("csv", 1, 4, "revenue", "1,000"), ("split", 1, 2, "order_date", "2024-02-30")]


def test_files_in_a_common_table_are_aligned_as_records_are(spark):
    names = [" Order Date", "Region", " region", "row", "REVENUE\t"]
    rows = [(1, 3, "d", " a ", "z", "x", "1"), (1, 2, "d", "a", "z", "x ", "1"), (2, 2, "d", "a", "z", "x", "1"), (1, 4, "nan", None, None, None, None),
            (1, 5, None, None, None, None, None), (1, 6, "d", "a", "y", "x", "1"), (1, 7, None, "nan ", None, None, None), (2, 8, "", "nan", "b", None, "")]
    table = spark.createDataFrame([("split", *r) for r in rows], "source string, upload_id long, row_no long, " + ", ".join(f"`{n}` string" for n in names))
    records = spark.createDataFrame([("split", u, i, names, list(cells)) for u, i, *cells in rows],
                                    "source string, upload_id long, row_no long, columns array<string>, values array<string>")
    found = sorted(map(repr, sales.aligned_rows(table).collect()))
    assert found == sorted(map(repr, sales.aligned_records(records).collect())) and len(found) == 5


@pytest.mark.parametrize("limit", [5, 50_000])
def test_quartiles_and_outliers_do_not_depend_on_how_long_a_column_is(spark, limit):
    rng = np.random.default_rng(8)
    columns = {(g, c): np.append(rng.normal(size=n), 9.0) for g, n in enumerate([0, 3, 4, 40, 300]) for c in "ab"}
    numbers = spark.createDataFrame([(*k, float(v)) for k, values in columns.items() for v in values], "g long, c string, value double").repartition(3)
    found = {(r["g"], r["c"]): r for r in group_profiles.quartiles_and_outliers(numbers, ["g", "c"], limit).collect()}
    assert set(found) == set(columns)
    for k, values in columns.items():
        low, middle, high = np.percentile(values, [25, 50, 75])
        reach = 1.5 * (high - low)
        assert np.allclose([found[k]["p25"], found[k]["p50"], found[k]["p75"]], [low, middle, high])
        assert found[k]["outlier_count"] == int(((values < low - reach) | (values > high + reach)).sum())


def test_months_without_a_date_or_revenue_are_not_restated(spark):
    day = datetime(2024, 5, 3)
    rows = [(1, day, 2.0), (1, day, None), (1, None, 5.0), (2, datetime(2024, 6, 1), None), (2, day, 3.0)]
    monthly = restatements.monthly_revenue(spark.createDataFrame(rows, "upload_id long, order_date timestamp_ntz, revenue double"))
    assert "Filter" not in monthly._jdf.queryExecution().optimizedPlan().toString()  # a filter would parse dates and numbers twice
    sends = spark.createDataFrame([(2, 1, "ann", "a.csv")], "upload_id long, previous_upload_id long, uploader string, file_name string")
    assert [tuple(r)[4:] for r in restatements.restatements(sends, monthly).collect()] == [(datetime(2024, 5, 31).date(), 2.0, 3.0)]


def test_the_sales_table_takes_current_uploads_of_all_kinds(spark, scratch):
    at = datetime(2024, 5, 1)
    files = [(1, "a.csv", "u", at), (2, "a.csv ", "u", datetime(2024, 5, 2)), (3, "b.XLSX", "u", at), (4, "c.txt", "u", at), (5, "d.csv", "u", at)]
    names = "order_date, region, customer, product, category, units, unit_price, revenue, discount, channel, note, unnamed_13".split(", ")
    ledger = [(i, 1, "2024-01-01", f"r{i}", *[None] * 10) for i in (1, 2, 4, 5)] + [(5, 1, "2024-01-01", "r5", *[None] * 10)]
    lines = [(i, n, t) for i in (1, 3, 5) for n, t in enumerate(["Region,Units", 'csv,"1"'])]
    cells = sheet(3, {0: {0: ("s", "Region")}, 1: {0: ("s", "book")}})
    spark.createDataFrame(files, "upload_id long, file_name string, uploader string, received_at timestamp").write.parquet(f"{scratch}/uploads.parquet")
    spark.createDataFrame(ledger, "upload_id long, line_no long, " + ", ".join(f"{n} string" for n in names)).write.parquet(f"{scratch}/ledger_rows.parquet")
    spark.createDataFrame(lines, "upload_id long, line_no long, line string").write.parquet(f"{scratch}/upload_lines.parquet")
    spark.createDataFrame(cells, CELLS).write.parquet(f"{scratch}/sheet_cells.parquet")
    found = sorted((r["source"], r["upload_id"], r["row_no"], r["region"]) for r in uploads.sales_from_all_uploads(spark, scratch).collect())
    assert found == [("csv", 5, 1, "csv"), ("split", 2, 1, "r2"), ("split", 5, 1, "r5"), ("xlsx", 3, 1, "book")]
