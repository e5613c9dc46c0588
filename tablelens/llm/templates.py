"""Lines that recur across documents, also with other values in them.

Lines are parsed like log messages by a tree of fixed depth: the number of tokens,
then the leading tokens.  In a leaf that recurs, a token is constant where enough
lines share it at its position and variable elsewhere; constants and ``<*>`` make
the line's template.  Templates that recur are boilerplate, and their lines go.

What counts is how many different documents hold a template.  Exact copies of a
document and near copies count as one, so they don't turn its text into boilerplate.
Near copies are proposed by sketches, the smallest hashes of a text's word triples,
and compared in full where the sketches leave doubt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.joins import join_totals
from tablelens.sources.tables import new_run_dir

VARIABLE = "<*>"
LEADING_TOKENS = 3
_SKETCH, _KEYS = 64, 8
_DOUBT = 0.15  # three standard errors of a similarity near 0.8 that is estimated from a sketch of 64


def _masked(line: Column) -> Column:
    """Tokens one space apart, those with a digit replaced.  Patterns only run on lines that need them."""
    uneven = reduce(lambda found, c: found | line.contains(c), ["\t", "\n", "\x0b", "\x0c", "\r"], line.contains("  "))
    spaced = F.trim(F.when(uneven, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(line))
    return F.when(spaced.rlike("[0-9]"), F.regexp_replace(spaced, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)).otherwise(spaced)


def text_lines(docs: DataFrame) -> DataFrame:
    """Rows ``key, body, line_no, line`` (masked), ``n_tokens`` and ``leaf`` for lines that hold a token.

    ``key`` stands for the document's id and text, ``body`` for its text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.xxhash64("doc_id", text).alias("key"), F.xxhash64(text).alias("body"), F.split(text, "\n", -1).alias("lines"))
    rows = docs.select("key", "body", F.posexplode("lines").alias("line_no", "line"))
    # Tested before masking: Spark would move a test of the masked line down and mask every line twice.
    rows = rows.filter(F.ltrim("line", F.lit(" \t\n\x0b\x0c\r")) != "").withColumn("line", _masked(F.col("line")))
    n_tokens = F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1
    return (rows.withColumn("n_tokens", n_tokens)
            .withColumn("leaf", F.xxhash64("n_tokens", F.substring_index("line", " ", LEADING_TOKENS))))


def _triples(texts: DataFrame) -> DataFrame:
    """``body`` and ``triples``, the hashes of a text's word triples in order, for rows of ``body`` and ``text``."""
    words = texts.select("body", F.split("text", r"[\x20\x09-\x0D]").alias("words"))
    triple = lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))
    return words.select("body", F.transform("words", triple).alias("triples"))


def _smallest(hashes: str, n: int) -> Column:
    """The ``n`` smallest distinct values of a column of hashes.

    About 2 n lie below a bound that follows from the number of hashes, so only those
    are sorted, unless repeated ones leave too few.
    """
    bound = F.least(F.lit(2.0 ** 63 - 1024), 2.0 ** 64 * 2 * n / F.greatest(F.size(hashes), F.lit(1)) - 2.0 ** 63).cast("long")
    low = F.array(F.array_distinct(F.filter(hashes, lambda x: x < bound)))
    chosen = F.transform(low, lambda x: F.when(F.size(x) >= n, x).otherwise(F.array_distinct(hashes)))
    return F.slice(F.sort_array(F.get(chosen, 0)), 1, n)


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``body`` and ``group`` of different texts whose word triples are ``threshold`` alike or more.

    Texts that share one of their _KEYS smallest hashes are compared with one text
    of that hash, so a large group takes few comparisons.  Their sketches decide clear
    cases, and all of their triples those within _DOUBT of the threshold.  Other
    texts are left out.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "sketches")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("body"), text.alias("text"))
    _triples(texts).select("body", _smallest("triples", _SKETCH).alias("sketch")).distinct().write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    keyed = sketches.select("body", F.explode(F.slice("sketch", 1, _KEYS)).alias("key"))
    first = keyed.groupBy("key").agg(F.min("body").alias("a"), F.count("*").alias("n")).filter("n > 1").select("key", "a")
    pairs = join_totals(keyed, first, ["key"]).filter("a != body").select("a", F.col("body").alias("b")).distinct()
    both = (pairs.join(sketches.select(F.col("body").alias("b"), F.col("sketch").alias("other")), "b")
            .join(sketches.select(F.col("body").alias("a"), "sketch"), "a"))
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, _SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other"), least))
    both.select("a", "b", (shared / F.size(least)).alias("alike")).filter(F.col("alike") >= threshold - _DOUBT).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    clear, doubtful = F.col("alike") >= threshold + _DOUBT, F.col("alike") < threshold + _DOUBT
    named = pairs.filter(doubtful).select(F.explode(F.array("a", "b")).alias("body")).distinct()
    _triples(texts.join(named, "body", "left_semi").distinct()).withColumn("triples", F.array_distinct("triples")).write.parquet(f"{path}/triples")
    triples = spark.read.parquet(f"{path}/triples")
    both = (pairs.filter(doubtful).join(triples.select(F.col("body").alias("b"), F.col("triples").alias("other")), "b")
            .join(triples.withColumnRenamed("body", "a"), "a"))
    same = F.size(F.array_intersect("triples", "other"))
    alike = pairs.filter(clear).select("a", "b").union(
        both.filter(same >= threshold * (F.size("triples") + F.size("other") - same)).select("a", "b"))
    return connected_components(alike).select(F.col("id").alias("body"), F.col("component_id").alias("group"))


def recurring_leaves(lines: DataFrame, min_documents: int) -> DataFrame:
    """The ``leaf`` values that ``min_documents`` different texts hold."""
    return (lines.groupBy("leaf", "body").agg(F.lit(1)).groupBy("leaf").agg(F.count("*").alias("documents"))
            .filter(F.col("documents") >= min_documents).select("leaf"))


def recurring_templates(lines: DataFrame, copies: DataFrame, min_documents: int, min_constant: float, min_tokens: int) -> DataFrame:
    """Hashes (``leaf``, ``line_hash``) of those masked ``lines`` of recurring leaves whose template stands in ``min_documents`` different documents.

    ``copies``: the ``group`` of each ``body`` that has near copies; a group counts
    as one document.  A template whose tokens are constant in less than the share
    ``min_constant`` is ordinary text that happens to begin alike; under
    ``min_tokens`` tokens, all of them have to be constant.
    """
    spark = lines.sparkSession
    path = new_run_dir(spark, "templates")
    (lines.join(copies, "body", "left")
     .select("leaf", "line", "n_tokens", F.xxhash64("line").alias("line_hash"), F.coalesce("group", "body").alias("document"))
     .distinct().write.parquet(path))
    held = spark.read.parquet(path)
    distinct = held.groupBy("leaf", "line_hash", "line", "n_tokens").agg(F.count("*").alias("places"))
    tokens = distinct.select("leaf", "line_hash", "n_tokens", "places", F.posexplode(F.split("line", " ")).alias("position", "token"))
    constant = (tokens.groupBy("leaf", "position", "token").agg(F.sum("places").alias("shared"))
                .filter((F.col("shared") >= min_documents) & (F.col("token") != VARIABLE)))
    known = (join_totals(tokens, constant, ["leaf", "position", "token"]).groupBy("leaf", "line_hash", "n_tokens").agg(
                 F.count("*").alias("constants"), F.bit_xor(F.xxhash64("position", "token")).alias("template"))
             .filter(F.col("constants") >= F.when(F.col("n_tokens") < min_tokens, 1.0).otherwise(min_constant) * F.col("n_tokens")).select("leaf", "line_hash", "template"))
    recurring = (join_totals(held.select("leaf", "line_hash", "document"), known, ["leaf", "line_hash"])
                 .groupBy("leaf", "template", "document").agg(F.lit(1)).groupBy("leaf", "template").agg(F.count("*").alias("documents"))
                 .filter(F.col("documents") >= min_documents))
    return join_totals(known, recurring, ["leaf", "template"]).select("leaf", "line_hash")


def drop_template_lines(docs: DataFrame, min_tokens: int = 5, min_documents: int = 20, min_constant: float = 0.6) -> DataFrame:
    """``docs`` without the lines of recurring templates; adds ``n_dropped_lines`` (int).

    Every row stays, also one that loses all its lines; null texts stay null.
    Lines under ``min_tokens`` tokens go only if they recur word for word, as lists
    of short entries begin alike by chance.  Blank lines stay.  Repeated rows stay
    repeated.  A column named ``n_dropped_lines`` is replaced.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "templates")
    text_lines(docs).write.parquet(f"{folder}/lines", compression="zstd")
    lines = spark.read.parquet(f"{folder}/lines")
    held = join_totals(lines.select("leaf", "line", "n_tokens", "body"), recurring_leaves(lines, min_documents), ["leaf"])
    held.distinct().write.parquet(f"{folder}/held", compression="zstd")
    held = spark.read.parquet(f"{folder}/held")
    # Only texts with such a line are counted, so only their near copies matter.
    holders = held.select("body").distinct()
    counted = docs.select("text").join(holders, F.xxhash64(F.coalesce("text", F.lit(""))) == holders["body"], "left_semi")
    recurring_templates(held, near_copies(counted), min_documents, min_constant, min_tokens).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    dropped = (lines.select("key", "line_no", "leaf", F.xxhash64("line").alias("line_hash"))
               .join(found, ["leaf", "line_hash"]).groupBy("key").agg(F.collect_set("line_no").alias("dropped")))
    kept = [c for c in docs.columns if c.lower() != "n_dropped_lines"]
    row = F.struct(*(F.col(f"`{c}`") for c in kept))  # inside, no name can clash with those used here
    joined = docs.select(row.alias("row"), F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit(""))).alias("key")).join(dropped, "key", "left")
    joined = joined.withColumn("lines", F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n", -1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    left = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return joined.select(*(F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(left).alias(c) if c.lower() == "text"
                           else F.col(f"row.`{c}`") for c in kept), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped_lines"))
