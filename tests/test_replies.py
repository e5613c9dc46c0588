"""Jobs over model replies and notes; every reply, statement and note here is made up for the tests."""

import datetime as dt

import pytest

from tablelens.plans import ledger, replies

# reply, Latin-1 text, text without markdown, report body
TEXTS = [
    (None, "", None, ""),
    ("", "", "", ""),
    ("\u201cFine\u201d \u2013 it\u2019s \u2014 ok\u2026", "\"Fine\" - it's -- ok...", "\u201cFine\u201d \u2013 it\u2019s \u2014 ok\u2026", "\"Fine\" - it's -- ok..."),
    ("\u2022 caf\u00e9\u00a0\u2192 \u4f60\U0001f600!", "- caf\u00e9 -> !", "\u2022 caf\u00e9\u00a0\u2192 \u4f60\U0001f600!", "- caf\u00e9 -> !"),
    ("## Top\n**Best**: *North*\n#1 2*3*4", "## Top\n**Best**: *North*\n#1 2*3*4", "Top\nBest: North\n1 234", "Top\nBest: North\n1 234"),
    ("**a\nb** * c", "**a\nb** * c", "a\nb * c", "a\nb * c"),
]
STATEMENTS = {
    "```sql\nSELECT region FROM data WHERE units > 3;\n```": ("ok", 1),
    "SELECT region, 100 * revenue / total FROM data CROSS JOIN (SELECT sum(revenue) AS total FROM data)": ("ok", 2),
    "SELECT region FROM data WHERE false": ("ok", 0),
    "SELECT a.region, b.region FROM data a JOIN data b ON a.units = b.units": ("ok", 2),
    "SELECT CAST(region AS INT) FROM data": ("error", None),
    "SELECT nothing FROM data": ("error", None),
    "DROP TABLE data": ("refused", None),
    "SELECT reflect('java.lang.Math', 'abs', 1) FROM data": ("refused", None),
    None: ("refused", None),
}


@pytest.fixture
def tables(spark, scratch):
    rows = [(i, "chat", text) for i, (text, *_) in enumerate(TEXTS)] + [(100 + i, "sql", text) for i, text in enumerate(STATEMENTS)]
    spark.createDataFrame(rows, "reply_id long, kind string, reply string").write.parquet(f"{scratch}/model_replies.parquet")
    return scratch


def test_reply_texts(spark, tables):
    chat = range(len(TEXTS))
    latin1 = {r["reply_id"]: r["latin1"] for r in replies.text_to_latin1(spark, tables).collect()}
    plain = {r["reply_id"]: r["plain"] for r in replies.strip_markdown(spark, tables).collect()}
    body = {r["reply_id"]: r["body"] for r in replies.plain_text(spark, tables).collect()}
    assert [(latin1[i], plain[i]) for i in chat] == [(a, b) for _, a, b, _ in TEXTS]
    assert body == {i: TEXTS[i][3] for i in chat}


def test_statements_are_run_to_their_end(spark, tables, monkeypatch):
    data = spark.createDataFrame([("North", 5, 10.0), ("South", 2, 30.0)], "region string, units int, revenue double")
    monkeypatch.setattr(replies, "cleaned_ledger", lambda spark, tables_dir: data)
    found = {r["reply_id"]: r for r in replies.run_model_sql(spark, tables, parallelism=2).collect()}
    assert {i: (r["status"], r["n_rows"]) for i, r in found.items()} == {100 + i: want for i, want in enumerate(STATEMENTS.values())}
    assert all((r["error"] is None) == (r["status"] == "ok") for r in found.values())


def test_notes(spark, scratch):
    notes = [(1, 1, " \u201cok\u201d\u4f60 \n"), (1, 1, " \u201cok\u201d\u4f60 \n"), (1, 2, None), (1, 3, "\ufb01ne \u2022")]
    spark.createDataFrame(notes, "upload_id long, line_no long, note string").write.parquet(f"{scratch}/ledger_rows.parquet")
    assert sorted(tuple(r) for r in ledger.note_text_cleanup(spark, scratch).collect()) == [(1, 1, "\"ok\"", 4, 1), (1, 3, "ne -", 4, 1)]


def test_ledger_signature_follows_the_files(spark, scratch):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "upload_id long, day date")
    rows.write.parquet(f"{scratch}/ledger_rows.parquet")
    before = ledger._source_signature(spark, scratch)
    assert before == ledger._source_signature(spark, scratch)
    rows.write.mode("append").parquet(f"{scratch}/ledger_rows.parquet")
    assert before != ledger._source_signature(spark, scratch)
