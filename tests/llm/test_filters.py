"""Quality classifier, quality rules, URL filter and the corpus pipeline."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tablelens.llm import jobs, quality, rules, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_match_plain_python(spark, tables_root):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "\n", "#", "\u00a0", "\U0001f600 ", "\t", "$x\r"], k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n ", "one two", "same same same same", "word " * 20_000, "a b c\na b c\n a b c"]
    texts += [r["text"] for r in spark.read.parquet(f"{tables_root}/sf0.001/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rules.text_counts(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_documents_of_common_lines_are_rejected(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    menu = "\n".join(prose(30) for _ in range(3))
    rows = [(i, f"{menu}\n{prose(10)}", "a") for i in range(40)] + [(i, f"{menu}\n{prose(300)}", "a") for i in range(40, 60)]
    rows += [(90, f"{menu}\n{prose(10)}", "b"), (91, menu, None), (92, None, "a"), (93, "", None), (94, prose(49), "a"), (95, prose(50), "a")]
    docs = spark.createDataFrame([(*r, True, 0) for r in rows], "doc_id long, text string, source string, kept boolean, n_words int")
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in rules.apply_rules(docs).collect()}
    assert all(found[i] == (False, False) for i in range(40)) and all(found[i] == (False, True) for i in range(40, 60))
    assert [found[i] for i in range(90, 96)] == [(False, True), (False, True), (True, False), (True, False), (True, False), (False, True)]
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_common_lines_go_from_large_hosts_too(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu, own = prose(60), [prose(60) for _ in range(1500)]
    rows = [(i, f"{menu}\n\n{own[i][:70]}" if i < 25 else own[i], "a") for i in range(1500)] + [(None, f"{own[0]}\n{menu}", "a")]
    found = rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: (r["kept"], r["text"]) for r in found} == {
        **{i: (False, f"\n{own[i][:70]}") if i < 25 else (True, own[i]) for i in range(1500)}, None: (True, own[0])}


def test_url_parts_and_longest_rule(spark):
    cases = [  # url, host, path, rule
        ("https://Shop.Example.COM/en/x?y#z", "shop.example.com", "/en/x", "example.com/en/"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
        ("http://a.www.example.com/en/q", "a.www.example.com", "/en/q", "www.example.com/en/"),
        ("http://example.com/english", "example.com", "/english", "com/"),
        ("http://example.com?x=/en/", "example.com", "", None),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("ftp://b.net/es/1", "b.net", "/es/1", "net/es/"),
        ("http://b.net/ES/1", "b.net", "/ES/1", None),
        ("x://y://z/a", "y:", "//z/a", None),
        ("no scheme/com/", "", "", None), ("", "", "", None), (None, "", "", None), ("http://", "", "", None),
        ("http://\u00dc.com/a\nb", "\u00dc.com", "/a\nb", "com/"),
    ]
    table = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, verdict string")
    labelled = spark.createDataFrame([("http://a.com/en/", 1), ("http://b.org/", 0), (None, 1), ("http://c.org/", None)], "url string, label int")
    found = urls.judge_urls(table, jobs.URL_RULES, labelled).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in found] == cases
    assert all(r["verdict"] == jobs.URL_RULES[r["rule"]] for r in found if r["rule"])
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    unlearned = urls.judge_urls(table, jobs.URL_RULES, labelled.limit(0)).filter("rule is null")
    assert {r["verdict"] for r in unlearned.collect()} == {"allow"}


def test_urls_keep_columns_of_any_name(spark):
    names = ["row", "_raw", "_probability", "_predicted", "_features", "_grams", "_host", "features", "a.b"]
    table = spark.createDataFrame([("http://a.org/x", *names)], ["url", *names])
    labelled = spark.createDataFrame([("http://a.com/en/", 1), ("http://b.org/", 0)], "url string, label int")
    judged = urls.judge_urls(table, {}, labelled)
    assert judged.columns == ["url", *names, "host", "path", "rule", "block_score", "verdict"]
    assert tuple(judged.first())[:len(names) + 1] == ("http://a.org/x", *names)


def test_learned_url_filter_generalises(spark):
    rng = random.Random(3)
    good = lambda: f"http://site{rng.randrange(10_000)}.org/articles/{rng.randrange(10_000)}"
    bad = lambda: f"http://casino{rng.randrange(10_000)}.biz/bonus/{rng.randrange(10_000)}"
    labelled = spark.createDataFrame([(f(), y) for f, y in ((good, 0), (bad, 1)) for _ in range(200)], "url string, label int")
    pages = spark.createDataFrame([(f(), v) for f, v in ((good, "allow"), (bad, "block")) for _ in range(100)], "url string, wanted string")
    judged = urls.judge_urls(pages, {}, labelled)
    assert judged.filter("verdict = wanted").count() >= 195


def test_quality_scores_separate_held_out_documents(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    scored = jobs.score_quality(spark, tables).filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    good, bad = (scored.loc[scored["quality"] == q, "score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.9
    assert (scored["predicted"] == (scored["score"] >= 0.3)).all()
    assert scored["score"].between(0, 1).all()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None), (None, ""), (3, "x" * 2_000_000)], "doc_id long, text string")
    for trusted in ([(1,), (1,), (None,), (77,)], []):
        model = quality.fit_quality(docs, spark.createDataFrame(trusted, "doc_id long"))
        scores = [r[0] for r in docs.select(model.column(docs["text"])).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.fit_quality(docs.limit(0), docs.select("doc_id")).prior == 0.5


def test_class_prior_is_found():
    rng = np.random.default_rng(2)
    bins = lambda x: np.histogram(x, 1000, (-4, 4))[0]
    good, everything = rng.normal(1, 0.5, 5000), np.concatenate([rng.normal(1, 0.5, 30_000), rng.normal(-1, 0.5, 70_000)])
    assert quality.estimate_prior(bins(good), bins(everything)) == pytest.approx(0.3, abs=0.05)


def test_pipeline_stages_judge_rows_without_an_id(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    item, shared, alone = prose(), prose(), prose()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, shared), (7, shared), (None, alone), (8, ""), (9, None), (None, None)]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, copy string, leak string, component_id string")
    left = lambda stage: {(r["doc_id"], r["text"]) for r in stage(spark, docs, str(tmp_path)).collect()}
    assert left(corpus_pipeline.keep_one_of_near_copies) == {*rows} - {(None, shared)}
    assert left(corpus_pipeline.drop_benchmark_leaks) == {*rows} - {(None, item)}


def test_pipeline_packs_what_its_stages_keep(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tables)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").subtract(before.select("doc_id")).isEmpty(), name
    packed = corpus_pipeline.run(spark, tables)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert packed.filter("offset + length > 4096").isEmpty()
