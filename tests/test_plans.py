"""Plan properties: work stays in the JVM and the number of jobs does not grow with columns."""

import random

import pytest
from pyspark.sql import functions as F

from tablelens.operators import aggregates, cleaning

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _wide(spark, n_cols, rows=300, seed=1):
    rng = random.Random(seed)
    data = [tuple([i] + [rng.choice([None, float(rng.randint(0, 50)), float("nan")]) for _ in range(n_cols)]) for i in range(rows)]
    return spark.createDataFrame(data, ", ".join(["id long"] + [f"c{i} double" for i in range(n_cols)]))


def _text(spark, n_cols, rows=200, seed=2):
    rng = random.Random(seed)
    vals = [" 1", "2.5", "x", None, "2024-01-0%d" % rng.randint(1, 9), "nan"]
    data = [tuple([i] + [rng.choice(vals) for _ in range(n_cols)]) for i in range(rows)]
    return spark.createDataFrame(data, ", ".join(["id long"] + [f"t{i} string" for i in range(n_cols)]))


def _jobs(spark, action):
    group = f"plan-check-{random.random()}"
    spark.sparkContext.setJobGroup(group, "counting jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_cleaning_jobs_do_not_grow_with_columns(spark):
    few = _jobs(spark, lambda: cleaning.clean_table(_text(spark, 3), ["id"]).table.collect())
    many = _jobs(spark, lambda: cleaning.clean_table(_text(spark, 12), ["id"]).table.collect())
    assert many <= few + 1


def test_trend_and_histogram_totals_equal_input_totals(spark):
    df = _wide(spark, 2, rows=500).withColumn("d", F.expr("date_add(date'2024-01-01', cast(id * 3 % 200 as int))"))
    total = df.select(F.sum(F.nanvl("c0", F.lit(None)))).first()[0]
    for freq in ("day", "week", "month", "quarter", "year"):
        assert abs(aggregates.trend(df, "d", "c0", freq).select(F.sum("value")).first()[0] - total) < 1e-6
    n = df.where(F.col("c1").isNotNull() & ~F.isnan("c1")).count()
    assert aggregates.histogram(df, "c1", 7).select(F.sum("n")).first()[0] == n


def _plan_text(df):
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trend_reads_two_columns_once(spark, sf001):
    from tablelens.plans import register
    plan = _plan_text(register.trend_month(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<business_day:date,gross_sales:double>"]


def test_filters_reach_the_scan(spark, sf001):
    from tablelens.plans import register
    plan = _plan_text(register.sql_filter_project(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(promo,true)" in p and "GreaterThanOrEqual(business_day" in p for p in pushed)
    assert any("StringStartsWith(store_code,ST-0)" in p for p in pushed)
