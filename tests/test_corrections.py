"""Second readings, standard spellings and restated revenue; all names and figures are made up for the tests."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from tablelens.operators import recovery, restatements, spellings
from tablelens.plans import ledger, uploads


def test_amounts_with_currency_signs_and_grouped_digits(spark):
    cases = {
        "$1,234.50": 1234.5, "1,234": 1234.0, "-€ 5": -5.0, "$-5": -5.0, "7 £": 7.0, "7\u00a0€": 7.0, "12,345,678.9": 12345678.9, "1e3": 1000.0,
        "10%": None, "-": None, "1,23": None, "1234,567": None, "$5$": None, "$$5": None, "$": None, "$inf": None, "": None, None: None,
        "1,234.5,678": None, "inf": float("inf"), "$.5": 0.5, "--5": None, "5 5": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["v"] for r in df.select("t", recovery.read_amount(F.col("t")).alias("v")).collect()} == cases


def test_dates_are_read_in_their_files_format(spark):
    rows = [(1, "13/4/2024"), (1, "3/4/2024"), (1, "2024-05-01"), (1, "TBD"), (2, "2024-01-01"), (2, "3/4/2024"), (2, "3/3/2024"), (2, "2/25/2024"),
            (2, "2024-01-02"), (2, "2024-01-03"), (2, "2024-01-04"), (3, "soon"), (4, None)]
    df = spark.createDataFrame(rows, "g long, d string").repartition(3)
    found = {(r["g"], r["d"]): r["again"]["d"] for r in recovery.read_again(df, "g", ["d"], []).collect()}
    day = lambda *d: datetime(2024, *d)
    assert found == {
        (1, "13/4/2024"): day(4, 13), (1, "3/4/2024"): day(4, 3), (1, "2024-05-01"): day(5, 1), (1, "TBD"): None, (2, "2024-01-01"): day(1, 1),
        (2, "3/4/2024"): None, (2, "3/3/2024"): day(3, 3), (2, "2/25/2024"): day(2, 25), (2, "2024-01-02"): day(1, 2), (2, "2024-01-03"): day(1, 3),
        (2, "2024-01-04"): day(1, 4), (3, "soon"): None, (4, None): None}


def test_the_completed_ledger_keeps_rows_and_numbers(spark, sf001):
    before = {(r["upload_id"], r["line_no"]): r for r in ledger.clean_ledger(spark, sf001).collect()}
    after = ledger.recover_lost_values(spark, sf001)
    rows = after.collect()
    assert len(rows) == len(before) and after.dtypes[:2] == [("upload_id", "bigint"), ("line_no", "bigint")]
    assert dict(after.dtypes)["units"] == dict(after.dtypes)["revenue"] == "double" and dict(after.dtypes)["order_date"] == "timestamp_ntz"
    recovered = Counter()
    for r in rows:
        old = before[r["upload_id"], r["line_no"]]
        for c in after.columns:
            if c in ledger.NUMBERS and old[c] is None or c == "order_date":
                recovered[c] += old[c] is None and r[c] is not None
            else:
                assert r[c] == old[c]
    assert recovered["revenue"] > 0 and recovered["order_date"] > 0


def test_names_get_their_most_frequent_spelling(spark, sf001):
    df = ledger.clean_ledger(spark, sf001)
    name = lambda v: re.sub(r"\s+", " ", v).lower()
    rows, counts = df.collect(), {c: Counter() for c in ledger.NAMES}
    for r in rows:
        for c in ledger.NAMES:
            counts[c][r[c]] += 1
    standard = {c: {} for c in ledger.NAMES}
    for c in ledger.NAMES:
        for v in sorted((v for v in counts[c] if v), key=lambda v: (-counts[c][v], v.encode())):
            standard[c].setdefault(name(v), v)
    expected = Counter(tuple(standard[c][name(r[c])] if c in ledger.NAMES and r[c] else r[c] for c in df.columns) for r in rows)
    found = ledger.standard_spellings(spark, sf001)
    assert found.columns == df.columns and Counter(map(tuple, found.collect())) == expected
    assert spellings.replaced_spellings(found, ledger.NAMES).count() == 0


def test_rows_stay_in_place_while_their_names_are_put_right(spark):
    df = spark.createDataFrame([(1, "North", "Web"), (2, "north", "Web"), (3, "North", "web"), (4, None, "")], "k int, region string, channel string")
    replaced = spellings.replaced_spellings(df, ["region", "channel"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of spellings were large
    try:
        found = spellings.standardise(df, replaced, ["region", "channel"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and plan.count("SortMergeJoin") == 0
        shuffled = spellings.standardise(df, replaced, ["region", "channel"], max_broadcast=1)
        for result in (found, shuffled):
            assert sorted(tuple(r) for r in result.collect()) == [(1, "North", "Web"), (2, "North", "Web"), (3, "North", "Web"), (4, None, "")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_send_is_compared_with_the_one_before(spark):
    at = lambda d: datetime(2024, 5, d)
    files = [(5, "u", "a.csv ", at(1)), (3, "u", "a.csv", at(2)), (4, "u", " a.csv", at(2)), (6, "v", "a.csv", at(3)), (7, "u", "b.csv", at(1)), (8, "u", "b.csv", at(4))]
    sends = restatements.repeated_sends(spark.createDataFrame(files, "upload_id long, uploader string, file_name string, received_at timestamp"))
    sales = [(5, at(1), 10.0), (5, at(9), -4.0), (5, None, 1.0), (3, at(2), 6.0), (3, datetime(2024, 2, 3), 1.0), (3, at(1), None), (6, at(1), 9.0)]
    monthly = restatements.monthly_revenue(spark.createDataFrame(sales, "upload_id long, order_date timestamp_ntz, revenue double"))
    feb, may = date(2024, 2, 29), date(2024, 5, 31)
    assert sorted(map(tuple, restatements.restatements(sends, monthly).collect())) == [
        (3, 5, "u", "a.csv", feb, 0.0, 1.0), (3, 5, "u", "a.csv", may, 6.0, 6.0), (4, 3, "u", "a.csv", feb, 1.0, 0.0), (4, 3, "u", "a.csv", may, 6.0, 0.0)]


def test_restated_months_continue_from_send_to_send(spark, sf001):
    rows = uploads.restated_revenue(spark, sf001).collect()
    assert rows and len({(r["upload_id"], r["period"]) for r in rows}) == len(rows)
    after = {(r["upload_id"], r["period"]): r["revenue_after"] for r in rows}
    known = defaultdict(set)
    for r in rows:
        known[r["upload_id"]].add(r["period"])
    for r in rows:
        if r["previous_upload_id"] in known:
            assert r["revenue_before"] == after.get((r["previous_upload_id"], r["period"]), 0.0)
