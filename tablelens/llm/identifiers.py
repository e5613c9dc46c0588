"""Personal identifiers: fixed forms first, then others that stand where those stand.

Emails, IP addresses, card and phone numbers of the fixed forms are the seeds.
The words before a seed are a pattern.  Patterns and the identifiers they stand
before form a graph, which is scored in turns: a pattern by the share of its
instances that are trusted, an instance by its best pattern.  Patterns of high
confidence, met by several different seeds, then find identifiers that no fixed
form describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.joins import join_totals
from tablelens.sources.tables import new_run_dir

KINDS = ("email", "ip", "card", "phone")
# Possessive forms of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, [0-9]+(\.[0-9]+){3},
# [0-9]([ -]?[0-9])+ and \+[0-9][ ().0-9-]+[0-9]: same matches, in linear time and without recursion.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Other candidates: a word with a digit and the groups of digits that go on with it, or a word with an at sign, also a spelled one.
OTHER = (r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+(?:(?<=[0-9)])\x20[(]?[0-9]{2}[^\x20\x09-\x0D]*+)*+"
         r"|[^\x20\x09-\x0D@(\[]++(?:@|[(\[](?i:at)[)\]])[^\x20\x09-\x0D]++)")
_TWO_WORDS = r"[\x20\x09-\x0D]([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_NEAR_CHARS = 80
_SPAN = "array<struct<start:int,end:int,value:string,context:string>>"


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), "phone": F.length(digits).between(9, 15),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)}[kind]


def _context(before: Column) -> Column:
    """The last two words, lower-cased and with 0 for numbers; only long words need more than the last few characters."""
    padded = F.concat(F.lit(" "), before)
    near = F.nullif(F.regexp_extract(F.right(padded, F.lit(_NEAR_CHARS)), _TWO_WORDS, 1), F.lit(""))
    words = F.coalesce(near, F.when(F.length(padded) > _NEAR_CHARS, F.regexp_extract(padded, _TWO_WORDS, 1)), F.lit(""))
    return F.regexp_replace(F.lower(words), "[0-9]+", "0")


def _matches(text: Column, form: str) -> Column:
    """Leftmost matches with start and end in code points and the two words before.

    Places add up along the text.  Adding to a list copies it, so a list of n
    matches grows by blocks of the square root of n.
    """
    between, values = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))
    both = F.arrays_zip(between.alias("before"), values.alias("value"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), _context(x["before"]).alias("context"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    empty = F.array().cast(_SPAN)

    def in_blocks(rows: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(rows))).cast("int")
        longer = lambda done, first: F.aggregate(
            F.slice(rows, first, width), F.struct(done["at"].alias("at"), empty.alias("spans")), add,
            lambda block: F.struct(block["at"].alias("at"), F.concat(done["spans"], block["spans"]).alias("spans")))
        return F.aggregate(F.sequence(F.lit(1), F.size(rows), width), F.struct(F.lit(0).alias("at"), empty.alias("spans")), longer)["spans"]

    spans = F.get(F.transform(F.array(F.filter(both, lambda x: x["value"].isNotNull())), in_blocks), 0)
    return F.when(text.rlike(form), spans).otherwise(empty)


def _valid(kind: str) -> Column:
    return F.filter(kind, lambda x: _is_valid(kind, x["value"]))


def _without_stops(x: Column) -> Column:
    """A candidate without the punctuation that ends its sentence or clause."""
    value = F.regexp_replace(x["value"], r"""(?<![.,;:!?"'])[.,;:!?"']++$""", "")
    return F.struct(x["start"].alias("start"), (x["start"] + F.length(value)).alias("end"), value.alias("value"), x["context"].alias("context"))


def _labelled(kind: str):
    name = F.lit(kind if kind in KINDS else None).cast("string")
    return lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), x["context"].alias("context"), name.alias("kind"))


def _numbered(kind: str):
    order = F.lit(KINDS.index(kind) + 1).cast("long").alias("order")
    return lambda x: F.struct(order, x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"))


def _patterns(edges: DataFrame, turns: int) -> DataFrame:
    """Confidence of each (context, kind), and how many different seeds it met.

    ``edges``: distinct context, value (both hashes) and seed kind (null for other
    identifiers).  Frequent values and contexts are split over tasks.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "identifiers")
    seeds = edges.filter("kind is not null").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    met = edges.groupBy("context").agg(F.count_distinct("value").alias("n"))
    seed_count = edges.filter("kind is not null").groupBy("context", "kind").agg(F.count_distinct("value").alias("n_seeds"))
    pairs, trusted = edges.select("context", "value").distinct(), seeds
    for turn in range(turns):
        scored = (join_totals(pairs, trusted, ["value"]).groupBy("context", "kind").agg(F.sum("trust").alias("trust"))
                  .join(met, "context").select("context", "kind", (F.col("trust") / (F.col("n") + 1)).alias("confidence")))
        scored.write.parquet(f"{folder}/{turn}")
        scored = spark.read.parquet(f"{folder}/{turn}")
        others = join_totals(join_totals(pairs, seeds, ["value"], "left_anti"), scored, ["context"]).groupBy("value", "kind").agg(F.max("confidence").alias("trust"))
        trusted = seeds.union(others)
    return scored.join(seed_count, ["context", "kind"])


def find_identifiers(docs: DataFrame, min_confidence: float = 0.75, min_seeds: int = 5, turns: int = 3) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of every document: arrays of (order, start, end, value).

    ``order`` is the kind's place in KINDS; arrays are sorted by it, then start.
    ``base`` holds matches of the fixed forms, ``spans`` also what patterns found.
    Null texts hold none.  Rows with one id and text share their findings.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "identifiers")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    for kind in KINDS:
        docs = docs.withColumn(kind, _matches(F.col("text"), FORMS[kind]))
        docs = docs.withColumn(kind, _valid(kind))
    docs = docs.withColumn("other", F.transform(_matches(F.col("text"), OTHER), _without_stops)).drop("text")
    apart = lambda x: ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    docs.withColumn("other", F.filter("other", apart)).write.parquet(path)
    found = spark.read.parquet(path)
    rows = found.select("key", F.explode(F.concat(*(F.transform(c, _labelled(c)) for c in (*KINDS, "other")))).alias("x")).select("key", "x.*")
    rows = rows.filter("context != ''").withColumn("context", F.xxhash64("context"))
    patterns = _patterns(rows.select("context", F.xxhash64("value").alias("value"), "kind").distinct(), turns)
    sure = patterns.filter((F.col("confidence") >= min_confidence) & (F.col("n_seeds") >= min_seeds))
    sure = sure.groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    more = join_totals(rows.filter("kind is null").drop("kind"), sure, ["context"]).distinct()
    more = more.groupBy("key").agg(F.collect_list(F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end", "value")).alias("more"))
    base = F.sort_array(F.concat(*(F.transform(kind, _numbered(kind)) for kind in KINDS)))
    found = found.select("doc_id", "key", base.alias("base")).join(more, "key", "left")
    return found.select("doc_id", "base", F.sort_array(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).alias("spans"))
