import pytest
from pyspark.sql import functions as F

from tablelens.operators.sql import RefusedStatement, plan_sql, run_sql


def test_runs_a_select_over_data(spark):
    data = spark.createDataFrame([(1, "a"), (2, "b")], "x int, s string")
    out = run_sql(spark, data, "```sql\nSELECT s FROM data WHERE x > 1 ORDER BY s;\n```".strip("`").replace("sql\n", ""))
    assert [r[0] for r in out.collect()] == ["b"]
    cte = run_sql(spark, data, "WITH t AS (SELECT x FROM data) SELECT sum(x) AS n FROM t;")
    assert cte.first()["n"] == 3


@pytest.mark.parametrize("stmt", ["DROP TABLE t", "INSERT INTO t SELECT 1", "SELECT 1; SELECT 2", "", "SET a=b"])
def test_refuses_commands(spark, stmt):
    data = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(RefusedStatement):
        run_sql(spark, data, stmt)
    assert plan_sql(spark, data, stmt)[0] == "refused"


def test_reports_analysis_errors(spark):
    data = spark.createDataFrame([(1,)], "x int")
    status, error, _ = plan_sql(spark, data, "SELECT strftime('%Y', x) FROM data")
    assert status == "error" and error


@pytest.mark.parametrize("stmt", [
    "SELECT reflect('java.lang.System', 'getProperty', 'user.home') FROM data",
    "SELECT * FROM data JOIN parquet.`/some/file` USING (x)",
    "SELECT * FROM `parquet`.`FILE`",
    "SELECT * FROM parquet . /*x*/ `FILE`",
    "SELECT `reflect`('java.lang.System', 'getProperty', 'user.home')",
    "SELECT reflect/**/('java.lang.System', 'getProperty', 'user.home')",
    "SELECT x FROM data WHERE x = (SELECT max(id) FROM parquet.`FILE`)",
    "SELECT x FROM data WHERE EXISTS (SELECT 1 FROM other_table)",
    "SELECT x FROM data WHERE x IN (WITH t AS (SELECT id FROM other_table) SELECT id FROM t)",
    "SELECT try_reflect('java.lang.System', 'getProperty', 'user.home')",
])
def test_refuses_to_leave_the_data(spark, scratch, stmt):
    spark.range(3).write.parquet(f"{scratch}/file")
    spark.range(3).createOrReplaceTempView("other_table")
    data = spark.createDataFrame([(1,)], "x int")
    assert plan_sql(spark, data, stmt.replace("FILE", f"{scratch}/file"))[0] == "refused"


def test_statements_over_stored_and_made_up_rows_run(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/table")
    data = spark.read.parquet(f"{scratch}/table").withColumn("s", F.lit("parquet.`/x`"))
    for stmt, n in [("SELECT * FROM data a JOIN data b USING (id) WHERE a.id > (SELECT min(id) FROM data)", 4), ("SELECT * FROM range(3)", 3),
                    ("SELECT v FROM VALUES (1), (2) AS t(v) WHERE v IN (SELECT id FROM data)", 2), ("WITH t AS (SELECT * FROM data) SELECT * FROM t UNION ALL SELECT * FROM t", 10),
                    ("SELECT * FROM data WHERE s = 'parquet.`/x`'", 5)]:
        assert run_sql(spark, data, stmt).count() == n


def test_text_that_only_looks_like_a_call_runs(spark):
    data = spark.createDataFrame([("reflect(",)], "x string")
    assert run_sql(spark, data, "SELECT x FROM data WHERE x = 'reflect('").count() == 1
