"""Report texts, quality figures and channel trends of uploads. All uploads and replies here are made up for the tests."""

from datetime import date, datetime

import pytest

from tablelens.operators import reports
from tablelens.plans import ledger

DATA = ["order_date", "region", "customer", "product", "category", "units", "unit_price", "revenue", "discount", "channel", "note", "unnamed_13"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    row = lambda upload, line, **cells: (upload, line, *(cells.get(c) for c in DATA))
    rows = [row(1, i, order_date=f"2024-01-{i + 1:02d}", revenue=str(i), channel="web") for i in range(28)]
    rows += [row(2, 1, order_date="soon", revenue="7", channel="web"), row(2, 2, order_date="2024-02-20", revenue="1,5", channel="Web"), row(3, 1)]
    rows += [row(2, 3, order_date="2024-02-20", revenue="5", channel="Web"), row(2, 4, order_date="2024-02-20", revenue="5", channel="Web")]
    spark.createDataFrame(rows, "upload_id long, line_no long, " + ", ".join(f"{c} string" for c in DATA)).write.parquet(f"{folder}/ledger_rows.parquet")
    spark.createDataFrame([(1, "jan “new”.csv", "ann"), (2, "", "bo")], "upload_id long, file_name string, uploader string").write.parquet(f"{folder}/uploads.parquet")
    at = datetime(2024, 3, 1)
    replies = [(1, 1, "summary", "old", at), (2, 1, "summary", "**Sales** rose…", at), (3, 1, "summary", " ", datetime(2024, 3, 2)), (4, 2, "chat", "no", at)]
    spark.createDataFrame(replies, "reply_id long, upload_id long, kind string, reply string, asked_at timestamp").write.parquet(f"{folder}/model_replies.parquet")
    return folder


def test_every_upload_gets_four_sections(spark, tables):
    found = {(r["upload_id"], r["section"]): r["body"] for r in ledger.report_each_upload(spark, tables).collect()}
    assert set(found) == {(u, s) for u in (1, 2, 3) for s in (1, 2, 3, 4)}
    assert found[1, 1] == 'File analyzed: jan "new".csv\nRows: 28   Columns: 3' and found[2, 1].startswith("File analyzed: dataset\nRows: 3 ")
    assert found[1, 2].split("\n") == ["- Original shape: 28 rows x 12 cols -> Cleaned shape: 28 rows x 3 cols", "- Auto-detected date column(s): order_date",
                                       "- Converted column 'revenue' to numeric."]
    assert "- Removed 1 duplicate row(s)." in found[2, 2] and found[3, 2] == "- Original shape: 1 rows x 12 cols -> Cleaned shape: 0 rows x 0 cols"
    assert found[1, 3] == "Sales rose..." and found[2, 3] == reports.NO_SUMMARY and found[1, 4] == reports.NO_INSIGHTS


def test_quality_report_counts_lost_cells(spark, tables):
    found = {r["upload_id"]: tuple(r)[1:] for r in ledger.upload_quality_report(spark, tables).collect()}
    assert found == {1: ("ann", "jan “new”.csv", 84, 0, 0.0, []), 2: ("bo", "", 9, 2, 2 / 9, ["order_date", "revenue"]), 3: (None, None, 0, 0, 0.0, [])}


def test_channels_have_a_value_for_every_week(spark, tables):
    found = {(r["channel"], r["period"]): r["value"] for r in ledger.trend_by_channel(spark, tables).collect()}
    assert found["Web", date(2024, 2, 25)] == 5.0
    assert sum(v for (c, _), v in found.items() if c == "web") == sum(range(28)) and len(found) == 5
