from pyspark.sql import functions as F

from tablelens.functions import text


def one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_clean_cell_trims_python_white_space(spark):
    values = [" a\t", "  ", " nan ", "NaN", "　x ", "\x1cy\x1f", None, "a  b"]
    assert one(spark, text.clean_cell, values) == ["a", "", None, "NaN", "x", "y", None, "a  b"]


def test_clean_cell_matches_str_strip():
    for ch in map(chr, range(0x3001)):
        assert (ch in text.WHITESPACE) == ch.isspace()


def test_latin1_map_and_drop(spark):
    values = ["café—\U0001F680…", None, "‘q’ “d” → ←  中"]
    out = one(spark, text.to_latin1, values)
    assert out == ["café--...", "", "'q' \"d\" -> <-  "]
    assert one(spark, text.to_latin1, out) == out


def test_dropped_by_latin1_counts_unmapped_characters(spark):
    assert one(spark, text.dropped_by_latin1, ["a—b\U0001F680中é"]) == [2]


def test_strip_markdown(spark):
    values = ["**a** *b* 2*3*4", "## T", "#1", "x\n### y", "a * b", "**x\ny**", None]
    assert one(spark, text.strip_markdown, values) == ["a b 234", "T", "1", "x\ny", "a * b", "x\ny", None]


def test_strip_sql_fences(spark):
    values = ["```sql\nSELECT 1;;\n```", None, "Here:\n```SQL\nSELECT 2\n```;", "  SELECT 3 ;  "]
    out = one(spark, text.strip_sql_fences, values)
    assert out == ["SELECT 1", "", "Here:\nSQL\nSELECT 2", "SELECT 3"]
    assert one(spark, text.strip_sql_fences, out) == out


def test_missing_tokens(spark):
    values = ["", "NA", "#N/A N/A", "-1.#QNAN", " NA", "na", "x"]
    assert one(spark, text.missing_token_to_null, values) == [None, None, None, None, " NA", "na", "x"]
