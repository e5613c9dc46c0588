"""Run one user- or model-written SELECT over a table exposed as ``data``.

The statement is embedded as a subquery:

    WITH data AS (SELECT * FROM <the table>) SELECT * FROM (
    <statement>
    )

so only a query can parse: DROP, INSERT, SET and a second statement
are all syntax errors there, and nothing runs before parsing succeeds.
Inner CTEs and ORDER BY survive.  The table is passed as a DataFrame
argument, so no catalog table or global view is created or replaced.

The analysed plan is checked before anything runs: each relation in it must be the
table itself or made up by the statement (``VALUES``, ``range``), and no function
may call Java methods.  So a statement can't read files or other tables, however
it is written, and text that merely looks like that is left alone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

# Relations that hold no stored data.
_MADE_UP = {"OneRowRelation", "LocalRelation", "Range", "CTERelationRef"}
_JAVA_CALLS = {"CallMethodViaReflection", "TryReflect"}
_SUBQUERIES = {"ScalarSubquery", "Exists", "ListQuery", "LateralSubquery", "FunctionTableSubqueryArgumentExpression"}


class RefusedStatement(ValueError):
    """The text is not exactly one SELECT statement over ``data``."""


def _wrap(statement: str) -> str:
    body = statement.strip().rstrip(";").strip()
    if not body:
        raise RefusedStatement("empty statement")
    body = body.replace("{", "{{").replace("}", "}}")
    return "WITH data AS (SELECT * FROM {data}) SELECT * FROM (\n" + body + "\n)"


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _refuse_other_data(result: DataFrame, data: DataFrame) -> None:
    """Raise RefusedStatement if ``result`` reads anything but ``data`` or calls Java methods.

    Walks all operators and expressions of the analysed plan, subqueries included.
    """
    table = data._jdf.queryExecution().analyzed()
    left = [(result._jdf.queryExecution().analyzed(), True)]
    while left:
        node, is_plan = left.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AttributeReference":
            continue
        if kind in _JAVA_CALLS:
            raise RefusedStatement("calls Java methods")
        below = _items(node.children())
        if kind == "View" and below[0].sameResult(table):  # the table itself, passed as a view of this statement
            continue
        if kind == "View" or is_plan and not below and kind not in _MADE_UP:
            raise RefusedStatement("reads other data than the table")
        left += [(child, is_plan) for child in below]
        if is_plan:
            left += [(expression, False) for expression in _items(node.expressions())]
        elif kind in _SUBQUERIES:
            left.append((node.plan(), True))


def run_sql(spark: SparkSession, data: DataFrame, statement: str) -> DataFrame:
    """Plan ``statement`` over ``data``; raise RefusedStatement for anything else.

    Planning is eager (the analyzer checks names and types now), the
    execution stays lazy.
    """
    try:
        result = spark.sql(_wrap(statement), data=data)
    except ParseException as e:
        raise RefusedStatement(f"not a single SELECT statement: {e.getMessage() if hasattr(e, 'getMessage') else e}") from e
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            raise RefusedStatement("reads other data than the table") from e
        raise
    _refuse_other_data(result, data)
    return result


def plan_sql(spark: SparkSession, data: DataFrame, statement: str) -> tuple[str, str | None, DataFrame | None]:
    """(status, error, result) for a statement, planned but not run.

    status is 'ok', 'refused' (not a single query over ``data``) or 'error' (a query
    that does not analyse, such as an unknown column or function).
    """
    try:
        return "ok", None, run_sql(spark, data, statement)
    except RefusedStatement as e:
        return "refused", str(e), None
    except AnalysisException as e:
        return "error", str(e), None
    except Exception as e:  # any other planning failure is reported, not raised
        return "error", f"{type(e).__name__}: {e}", None
