"""Quality rules: counts within a text, and lines that too many documents of a host share.

Line frequency counts, per host, the distinct documents that hold a line after
case, digits and spacing are evened out; copies of one document count once.
Lines above the limit are taken as boilerplate and removed, and a document that
keeps too few of its words without them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.joins import join_totals

SPACE = r"[\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Runs of characters other than the ASCII space and tab to carriage return."""
    return F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), lambda w: w != "")


def _windows(words: Column, n: Column) -> Column:
    """Hash and position of every window of three words, equal windows side by side."""
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.cast("long").alias("at"))
    return F.sort_array(F.slice(F.transform(words, window), 1, F.greatest(n - 2, F.lit(0))))


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) of a whole text.

    Characters are code points; symbols are any of ``#*$%&|<>``; repeated lines
    hold a word and equal an earlier line.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({"_words": split_words(whole), "_lines": lines})
    words, n = F.col("_words"), F.size("_words")
    df = df.withColumns({"_windows": _windows(words, n), "_n": n,
                         "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                         "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
                         "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}).drop("_words", "_lines")
    equal = lambda x, i: x["hash"].eqNullSafe(F.get(F.col("_windows"), i)["hash"])
    at = F.sort_array(F.transform(F.filter("_windows", lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["at"]))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("covered"))
    step = lambda s, p: F.struct(p.alias("last"), (s["covered"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("covered"))
    df = df.withColumn("n_repeat_words", F.aggregate(at, start, step)["covered"])
    return df.withColumn("n_words", F.col("_n").cast("long")).drop("_windows", "_n")


def _line_hashes(text: Column) -> Column:
    """(line, words, line_no) of each line that holds a word, ``line`` a hash; case, digits and spacing don't matter."""
    even = lambda x: F.trim(F.regexp_replace(F.regexp_replace(F.lower(x), r"[0-9]+", "0"), SPACE + "+", " "))
    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(even(x).alias("x"), i.alias("line_no"))), lambda x: x["x"] != "")
    return F.transform(lines, lambda x: F.struct(
        F.xxhash64(x["x"]).alias("line"), (F.length(x["x"]) - F.length(F.replace(x["x"], F.lit(" "))) + 1).alias("words"), x["line_no"].alias("line_no")))


def common_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """``key``, ``common`` (line_no and words of common lines) and ``all_words`` of the documents that hold any.

    ``docs``: key, host, text.  A line is common when at least ``min_documents``
    distinct documents of the host hold it, however large the host is.
    """
    docs = docs.select("key", "host", F.xxhash64("text").alias("body"), _line_hashes(F.col("text")).alias("lines"))
    held = docs.select("host", "body", F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line")).distinct()
    common = held.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= min_documents).select("host", "line")
    rows = docs.select("key", "host", F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]).alias("all_words"), F.explode("lines").alias("x"))
    lost = join_totals(rows.select("key", "host", "all_words", "x.*"), common, ["line", "host"])
    return lost.groupBy("key").agg(F.collect_set(F.struct("line_no", "words")).alias("common"), F.max("all_words").alias("all_words"))


def apply_rules(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                min_documents: int = 20, min_left: float = 0.3) -> DataFrame:
    """Counts and verdict for every document: doc_id, the counts of ``text_counts``, base_failed, kept, text.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of them
    repeated.  ``kept`` is false for those and for documents left with under
    ``min_left`` of their words without common lines.  ``text`` lacks these lines;
    the counts are those of the whole text.  Rows without a host form one host.
    """
    text, of = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col(host).cast("string"), F.lit(""))
    key = F.xxhash64("doc_id", of, text).alias("key")
    counted = text_counts(docs.select("doc_id", "text", key))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    joined = counted.withColumn("base_failed", failed).join(common_lines(docs.select(key, of.alias("host"), text.alias("text")), min_documents), "key", "left")
    left = F.col("all_words") - F.aggregate("common", F.lit(0), lambda n, x: n + x["words"])
    joined = joined.withColumn("lines", F.when(F.col("common").isNotNull(), F.split("text", "\n", -1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.transform("common", lambda x: x["line_no"]))
    lines = F.transform(stay, lambda i: F.get("lines", i))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(left >= min_left * F.col("all_words"), F.lit(True))).alias("kept"),
                         F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")).alias("text"))
