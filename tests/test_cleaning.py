import datetime as dt

from pyspark.sql import functions as F

from tablelens.functions.dates import DATE_FORMATS, parse_with
from tablelens.functions.numbers import is_integer_literal, is_number, to_double
from tablelens.operators import cleaning


def test_number_recognition(spark):
    values = ["1", "-2.5", ".5", "1.", "1e3", "+inf", "-Infinity", "$12", "1,234.50", "10%", "0x1p3", "1d", "NaN", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(is_number(F.col("s")), to_double(F.col("s"))).collect()
    hits = [r[0] for r in got]
    assert hits == [True, True, True, True, True, True, True, False, False, False, False, False, False, False, None]
    assert [r[1] for r in got][:7] == [1.0, -2.5, 0.5, 1.0, 1000.0, float("inf"), float("-inf")]
    ints = df.select(is_integer_literal(F.col("s"))).collect()
    assert [r[0] for r in ints][:3] == [True, False, False]


def test_integer_literal_must_fit_64_bits(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "s string")
    assert [r[0] for r in df.select(is_integer_literal(F.col("s"))).collect()] == [True, False]


def test_date_formats(spark):
    cases = {
        "yyyy-MM-dd": [("2024-03-05", dt.datetime(2024, 3, 5)), ("2024-02-30", None), ("2024", None), ("45321", None)],
        "yyyy-MM-dd HH:mm:ss": [("2024-03-05 00:00:00", dt.datetime(2024, 3, 5)),
                                ("2024-03-05T13:04:05.5", dt.datetime(2024, 3, 5, 13, 4, 5, 500000))],
        "yyyy/M/d": [("2024/3/5", dt.datetime(2024, 3, 5))],
        "M/d/yyyy": [("3/5/2024", dt.datetime(2024, 3, 5)), ("13/5/2024", None)],
        "d/M/yyyy": [("5/3/2024", dt.datetime(2024, 3, 5))],
        "MMM d, yyyy": [("mar 5, 2024", dt.datetime(2024, 3, 5)), ("Mrz 5, 2024", None)],
        "d MMM yyyy": [("05 Mar 2024", dt.datetime(2024, 3, 5)), ("5 MAR 2024", dt.datetime(2024, 3, 5))],
    }
    for name, pairs in cases.items():
        df = spark.createDataFrame([(v,) for v, _ in pairs], "s string")
        got = [r[0] for r in df.select(parse_with(name, F.col("s"))).collect()]
        assert got == [e for _, e in pairs], name


def _score(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s string")
    samples = cleaning.first_values(df, ["s"], ["id"])
    return cleaning.score_date_formats(samples).first()


def test_date_threshold_is_strictly_over_80_percent(spark):
    sixteen = ["2024-01-%02d" % d for d in range(1, 17)] + ["x", "y", "z", "w"]
    seventeen = ["2024-01-%02d" % d for d in range(1, 18)] + ["x", "y", "z"]
    assert _score(spark, sixteen)["is_date"] is False
    r = _score(spark, seventeen)
    assert (r["is_date"], r["hits"], r["best_format"], r["sample_size"]) == (True, 17, "yyyy-MM-dd", 20)


def test_date_sample_is_first_twenty_non_missing(spark):
    values = [None] * 5 + ["2024-01-%02d" % d for d in range(1, 21)] + ["junk"] * 30
    assert _score(spark, values)["is_date"] is True


def test_format_ties_go_to_list_order(spark):
    r = _score(spark, ["1/2/2024", "3/4/2024"])
    assert r["best_format"] == "M/d/yyyy"
    names = [f.name for f in DATE_FORMATS]
    assert names.index("M/d/yyyy") < names.index("d/M/yyyy")


def _clean(spark, rows, schema):
    return cleaning.clean_table(spark.createDataFrame(rows, schema), ["id"])


def test_numeric_threshold_counts_all_rows(spark):
    nine = [(i, str(i)) for i in range(9)] + [(9, "x")]
    ten = [(i, str(i)) for i in range(10)] + [(10, "x")]
    nine_null = [(i, str(i), "k") for i in range(9)] + [(9, None, "k")]
    assert "s" not in _clean(spark, nine, "id int, s string").numeric_columns
    r = _clean(spark, ten, "id int, s string")
    assert r.numeric_columns == {"s": "bigint"}
    assert sorted(r.table.collect()) == [(i, i if i < 10 else None) for i in range(11)]
    assert "s" not in _clean(spark, nine_null, "id int, s string, t string").numeric_columns


def test_cleaning_order_dedups_text_before_numbers(spark):
    r = _clean(spark, [(1, "1"), (2, "1.0")], "id int, s string")
    assert sorted(r.table.collect()) == [(1, 1.0), (2, 1.0)]
    assert r.numeric_columns == {"s": "double"}


def test_clean_table_end_to_end(spark):
    # made-up rows: blank rows, a null-only column, padded text, repeats
    rows = [
        (1, " a ", "2024-01-01", None, "5"),
        (2, "a", "2024-01-01", None, "5"),
        (3, None, None, None, None),
        (4, "nan", "2024-01-02", None, "7"),
        (5, "  ", "bad", None, "x"),
        (6, "b", "2024-01-03", None, "8"),
        (7, "b", "2024-01-03", None, "8"),
        (8, "c", "2024-01-04", None, "9"),
        (9, "d", "2024-01-05", None, "10"),
        (10, "e", "2024-01-06", None, "11"),
        (11, "f", "2024-01-07", None, "12"),
        (12, "g", "2024-01-08", None, "13"),
        (13, "h", "2024-01-09", None, "14"),
        (14, "i", "2024-01-10", None, "15"),
        (15, "j", "2024-01-11", None, "16"),
    ]
    r = _clean(spark, rows, "id int, name string, day string, empty string, qty string")
    assert r.kept_columns == ["name", "day", "qty"]
    assert r.duplicates_removed == 2
    assert r.date_columns == {"day": "yyyy-MM-dd"}
    assert r.numeric_columns == {"qty": "bigint"}
    got = {row["id"]: row for row in r.table.collect()}
    assert sorted(got) == [1, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 15]
    assert got[4]["name"] is None and got[5]["name"] == ""
    assert got[5]["day"] is None and got[5]["qty"] is None
    messages = [m for _, _, m in r.audit.orderBy("seq").collect()]
    assert messages == [
        "Original shape: 15 rows x 4 cols -> Cleaned shape: 12 rows x 3 cols",
        "Removed 2 duplicate row(s).",
        "Auto-detected date column(s): day",
        "Converted column 'qty' to numeric.",
    ]
    q = sorted((x["id"], x["column_name"], x["raw_value"]) for x in r.quarantine.collect())
    assert q == [(5, "day", "bad"), (5, "qty", "x")]


def test_drop_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 2, "x")], "k int, a int, b string")
    out = cleaning.drop_duplicates(df, ["a", "b"], ["k"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [(1, 1, None), (3, 2, "x")]


def test_only_rows_with_equals_are_compared(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "a", None), (4, None, None)], "k int, a string, b string")
    alone, others = cleaning.split_repeats(df, ["a", "b"])
    assert sorted(r["k"] for r in alone.collect()) == [2, 4] and sorted(r["k"] for r in others.collect()) == [1, 3]
    alone, others = cleaning.split_repeats(df, ["a", "b"], max_broadcast=0)
    assert alone.isEmpty() and others.count() == 4


def test_different_rows_with_one_hash_all_stay(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", None)], "k int, a string, b string")
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1  # missing cells leave the hash as it is
    assert sorted(r["k"] for r in cleaning.drop_duplicates(df, ["a", "b"], ["k"]).collect()) == [1, 2]
    assert tuple(cleaning.count_duplicates(df, ["a", "b"]).first()) == (3, 2, 1)


def shuffled_rows(df):
    """Rows that the last run of ``df``, made without adaptive execution, shuffled."""
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        total += node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    return total


def test_text_of_rows_sent_many_times_is_not_shuffled(spark):
    # Made-up ledger: every row was sent five times, in files of their own.
    texts = F.concat(F.lit("text "), (F.col("id") % 40).cast("string"))
    df = spark.range(200).select((F.col("id") / 40).cast("bigint").alias("u"), (F.col("id") % 40).alias("l"), texts.alias("v"))
    df = df.unionAll(df.where("l < 3"))
    once = cleaning.drop_duplicates(df, ["v"], ["u", "l"], cleaning.key_ranges(df, ["u", "l"]), {"n": (F.sum, F.lit(1).cast("bigint"))})
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = sorted(tuple(r) for r in once.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert rows == [(0, i, f"text {i}", 10 if i < 3 else 5) for i in range(40)]
    assert shuffled_rows(once) == 43  # the first of each set, with its exact copies
    whole = cleaning.drop_duplicates(df, ["v"], ["u", "l"], extra={"n": (F.sum, F.lit(1).cast("bigint"))}, max_broadcast=0)
    assert sorted(tuple(r) for r in whole.collect()) == rows


def test_count_duplicates(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (" a", None), (None, None)], "x string, y string")
    assert tuple(cleaning.count_duplicates(df, ["x", "y"]).first()) == (4, 3, 1)


def test_audit_by_group_cleans_each_group(spark):
    rows = [(1, i, "2024-01-%02d" % (i + 1), str(i)) for i in range(5)] + [(1, 5, "2024-01-01", "0")]
    rows += [(2, 0, None, None), (2, 1, None, None)]
    rows += [(3, i, "x%d" % i, "v") for i in range(3)]
    df = spark.createDataFrame(rows, "upload_id long, line_no long, d string, n string")
    got = {r["upload_id"]: r for r in cleaning.audit_by_group(df, "upload_id", ["upload_id", "line_no"]).collect()}
    assert tuple(got[1])[1:] == (6, 2, 5, 2, 1, ["d"], ["n"])
    assert tuple(got[2])[1:] == (2, 2, 0, 0, 0, [], [])
    assert tuple(got[3])[1:] == (3, 2, 3, 2, 0, [], [])


def test_audit_by_group_orders_only_columns_that_hold_dates(spark, monkeypatch):
    ordered, first_values = [], cleaning.first_values
    monkeypatch.setattr(cleaning, "first_values", lambda df, columns, *a, **k: ordered.extend(columns) or first_values(df, columns, *a, **k))
    df = spark.createDataFrame([(1, 1, "Mar 5, 2024", "text", "7"), (2, 1, "x", "more", "8")], "u long, l long, d string, t string, n string")
    got = {r["u"]: r["date_columns"] for r in cleaning.audit_by_group(df, "u", ["u", "l"]).collect()}
    assert got == {1: ["d"], 2: []} and ordered == ["d"]


def test_number_test_agrees_with_the_pattern_on_random_text(spark):
    import random
    import re
    rng = random.Random(1)
    alphabet = list("0123456789+-.eExXpPdDfFnNaAiItTyY _$,%\t") + ["inf", "Infinity", "NaN", "0x1p3", "\x00"]
    vals = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(5000)}
    vals |= {"9223372036854775807", "9223372036854775808", "-9223372036854775808", "1e999", "+.5", "1."}
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    for v, n, i in df.select("s", is_number(F.col("s")), is_integer_literal(F.col("s"))).collect():
        plain = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v, re.ASCII)
        assert n == bool(plain or re.fullmatch(r"(?i)[+-]?(inf|infinity)", v)), v
        assert i == bool(re.fullmatch(r"[+-]?\d+", v, re.ASCII) and -2**63 <= int(v) < 2**63), v


def test_packed_key_dedup_matches_struct_dedup(spark):
    import random
    rng = random.Random(5)
    rows = [(rng.randint(-3, 3) * 10**17, rng.randint(0, 5), rng.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "u long, l long, v string")
    plain = sorted((tuple(r) for r in cleaning.drop_duplicates(df, ["v"], ["u", "l"]).collect()), key=repr)
    packed = sorted((tuple(r) for r in cleaning.drop_duplicates(df, ["v"], ["u", "l"], cleaning.key_ranges(df, ["u", "l"])).collect()), key=repr)
    assert plain == packed and len(plain) == 3


def test_first_values_for_sparse_and_dense_columns(spark):
    rows = [(i, f"d{i}", f"s{i}" if i % 50 == 0 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, dense string, sparse string")
    got = cleaning.first_values(df, ["dense", "sparse"], ["id"], n=5, head_rows=100).collect()
    by = {}
    for c, v in got:
        by.setdefault(c, []).append(v)
    assert sorted(by["dense"]) == sorted(f"d{i}" for i in range(5))
    assert sorted(by["sparse"]) == sorted(f"s{i}" for i in range(0, 250, 50))


def test_column_names_are_stripped_and_unique(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], ["id", " a", "A ", "x.y"])
    assert cleaning.clean_column_names(df, ["id"]).columns == ["id", "a", "A_2", "x.y"]
    r = cleaning.clean_table(spark.createDataFrame([(1, "q", "w")], ["id", " name ", "name"]), ["id"])
    assert r.table.columns == ["id", "name", "name_2"]


def test_audit_by_group_equals_cleaning_each_group_alone(spark):
    import random
    rng = random.Random(11)
    rows = []
    for upload in (1, 2, 3):
        fmt = {1: "2024-01-%02d", 2: "%d/1/2024", 3: "Jan %d, 2024"}[upload]
        for line in range(30 + upload * 7):
            day = rng.randint(1, 28)
            date = fmt % day if rng.random() > 0.1 else rng.choice(["TBD", "", "nan", "45321", " 2024-01-05 "])
            qty = rng.choice(["1", "2", "3.0", " 4 ", "x"]) if upload != 3 else rng.choice(["1", "2", "y", "z"])
            region = rng.choice([" North", "north", "nan", None, "South"])
            rows.append((upload, line, date, qty, region))
            if rng.random() < 0.1:
                rows.append((upload, line, date, qty, region))
        rows.append((upload, 999, None, None, None))
    df = spark.createDataFrame(rows, "upload_id long, line_no long, d string, q string, r string")
    got = {r["upload_id"]: r for r in cleaning.audit_by_group(df, "upload_id", ["upload_id", "line_no"]).collect()}
    for upload in (1, 2, 3):
        alone = cleaning.clean_table(df.where(F.col("upload_id") == upload).drop("upload_id"), ["line_no"])
        g = got[upload]
        assert g["rows_before"] == alone.rows_before and g["rows_after"] == alone.rows_after
        assert g["cols_after"] == len(alone.kept_columns) and g["duplicates_removed"] == alone.duplicates_removed
        assert g["date_columns"] == list(alone.date_columns) and g["numeric_columns"] == list(alone.numeric_columns)


def test_column_of_only_nan_text_is_kept_as_missing(spark):
    rows = [(1, "a", "nan", None), (2, "b", " nan ", None), (3, "b", "nan", None)]
    r = cleaning.clean_table(spark.createDataFrame(rows, "id int, s string, n string, e string"), ["id"])
    assert r.kept_columns == ["s", "n"] and r.rows_after == 2 and r.duplicates_removed == 1
    assert sorted(tuple(x) for x in r.table.collect()) == [(1, "a", None), (2, "b", None)]
