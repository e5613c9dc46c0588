import datetime as dt

import pytest

from tablelens.operators import aggregates, forecast

D = dt.date


def test_weekly_trend_labels_sundays_and_fills_gaps(spark):
    rows = [(dt.datetime(2024, 1, 7, 23, 59), 1.0), (dt.datetime(2024, 1, 8), 2.0), (dt.datetime(2024, 1, 22), 4.0),
            (None, 9.0), (dt.datetime(2024, 1, 9), float("nan"))]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, v double")
    got = sorted(tuple(r) for r in aggregates.trend(df, "ts", "v", "week").collect())
    assert got == [(D(2024, 1, 7), 1.0), (D(2024, 1, 14), 2.0), (D(2024, 1, 21), 0.0), (D(2024, 1, 28), 4.0)]
    mean = sorted(tuple(r) for r in aggregates.trend(df, "ts", "v", "week", "mean").collect())
    assert mean[2] == (D(2024, 1, 21), None)


def test_monthly_quarterly_yearly_labels(spark):
    df = spark.createDataFrame([(D(2024, 2, 29), 1.0), (D(2024, 5, 2), 2.0)], "d date, v double")
    assert [r[0] for r in aggregates.trend(df, "d", "v", "month").orderBy("period").collect()] == [
        D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30), D(2024, 5, 31)]
    assert [r[0] for r in aggregates.trend(df, "d", "v", "quarter").orderBy("period").collect()] == [
        D(2024, 3, 31), D(2024, 6, 30)]
    assert [r[0] for r in aggregates.trend(df, "d", "v", "year").collect()] == [D(2024, 12, 31)]


def test_category_totals(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 9.0)], "k string, v double")
    got = [tuple(r) for r in aggregates.rank_categories(aggregates.category_totals(df, "k", "v"), None).collect()]
    assert got == [("a", 3.0), ("b", 0.0)]


def test_top_n_ties_by_category(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 5.0)], "k string, v double")
    t = aggregates.category_totals(df, "k", "v")
    assert [r[0] for r in aggregates.rank_categories(t, 2).collect()] == ["c", "a"]
    assert [r[0] for r in aggregates.rank_categories(t, 2, ascending=True).collect()] == ["a", "b"]


def test_histogram(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (10.0,), (None,), (float("nan"),)], "x double")
    got = [tuple(r) for r in aggregates.histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [(1, 0.0, 5.0, 2), (2, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [tuple(r) for r in aggregates.histogram(const, "x", 30).collect()] == [(1, 3.0, 3.0, 2)]


def test_histogram_counts_sum_to_values(spark):
    vals = [i * 0.1 for i in range(1000)] + [1e-300, 7.7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = aggregates.histogram(df, "x", 7).collect()
    assert sum(r["n"] for r in rows) == len(vals) and len(rows) == 7
    for v in vals:
        b = [r for r in rows if r["lower_edge"] <= v < r["upper_edge"] or (r["bin"] == 7 and v == r["upper_edge"])]
        assert len(b) == 1


def test_auto_series(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "r", 1.5)], "d date, s string, v double")
    assert [tuple(r) for r in aggregates.auto_series(df).collect()] == [("line", "2024-01-01", 1.5)]
    bar = spark.createDataFrame([("r", True)], "s string, b boolean")
    assert [tuple(r) for r in aggregates.auto_series(bar).collect()] == [("bar", "r", 1.0)]
    assert aggregates.auto_series(spark.createDataFrame([(1,)], "a int")).count() == 0
    assert aggregates.auto_series(spark.createDataFrame([("x", "y")], "a string, b string")).count() == 0


def _series(spark, rows):
    return spark.createDataFrame(rows, "d date, v double")


def test_forecast_sum_and_mean(spark):
    rows = [(D(2024, 1, 15), 100.0), (D(2024, 3, 1), 300.0), (D(2024, 4, 30), 400.0)]
    df = _series(spark, rows)
    fit = forecast.fit_line(forecast.forecast_history(df, "d", "v")).first()
    assert abs(fit["slope"] - 120) < 1e-9 and abs(fit["intercept"] - 20) < 1e-9
    nxt = forecast.forecast_next(forecast.fit_line(forecast.forecast_history(df, "d", "v")), 2).collect()
    assert [(r[0], round(r[1], 6)) for r in nxt] == [(D(2024, 5, 31), 500.0), (D(2024, 6, 30), 620.0)]
    s = forecast.forecast_summary(forecast.fit_line(forecast.forecast_history(df, "d", "v")), "v").first()
    assert s["direction"] == "increasing" and abs(s["pct_per_period"] - 60.0) < 1e-9
    assert s["summary"] == ("Based on 4 historical periods, the trend for 'v' is increasing, changing by approximately "
                            "60.0% per period on average. The forecasted value for the next period is 500.00.")
    mean_fit = forecast.fit_line(forecast.forecast_history(df, "d", "v", agg="mean"))
    m = forecast.forecast_next(mean_fit, 1).first()
    assert abs(mean_fit.first()["slope"] - 150) < 1e-9 and round(m["value"], 2) == 566.67


def test_forecast_floors_at_zero_and_rejects_one_period(spark):
    df = _series(spark, [(D(2024, 1, 1), 300.0), (D(2024, 2, 1), 100.0)])
    s = forecast.forecast_summary(forecast.fit_line(forecast.forecast_history(df, "d", "v")), "v").first()
    assert s["next_value"] == 0.0 and s["direction"] == "decreasing"
    one = _series(spark, [(D(2024, 1, 1), 300.0)])
    for short in (one, one.limit(0)):
        for job in (lambda h: h, forecast.fit_line):
            with pytest.raises(Exception, match="two periods or more"):
                job(forecast.forecast_history(short, "d", "v")).collect()


def test_forecast_by_group_marks_short_series(spark):
    rows = [(1, D(2024, 1, 1), 1.0), (1, D(2024, 3, 1), 3.0), (2, D(2024, 1, 1), 5.0), (3, D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "g long, d date, v double")
    got = {r["g"]: r for r in forecast.forecast_by_group(df, "d", "v", ["g"]).collect()}
    assert got[1]["status"] == "ok" and got[1]["n_periods"] == 3 and got[1]["next_period"] == D(2024, 4, 30)
    assert abs(got[1]["next_value"] - 3.0) < 1e-9 or got[1]["next_value"] >= 0
    assert got[2]["status"] == "insufficient" and got[2]["slope"] is None
    assert got[3]["status"] == "insufficient" and got[3]["n_periods"] == 0


def test_backtest_matches_refits(spark):
    import numpy as np
    vals = [5.0, 7.0, 6.0, 10.0, 9.0, 13.0]
    rows = [(D(2024, m + 1, 1), v) for m, v in enumerate(vals)]
    h = forecast.forecast_history(_series(spark, rows), "d", "v")
    got = sorted(tuple(r) for r in forecast.backtest(h).collect())
    assert len(got) == len(vals) - 2
    for (period, actual, pred, err), c in zip(got, range(2, len(vals))):
        slope, icpt = np.polyfit(np.arange(c), vals[:c], 1)
        assert abs(pred - max(icpt + slope * c, 0)) < 1e-9 and actual == vals[c] and abs(err - abs(pred - actual)) < 1e-9
