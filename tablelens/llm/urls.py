"""URL filtering: listed rules first, a learned classifier for what they leave open.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 15


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of path, such as ``example.com/en/``) that fits, else null.

    A rule fits its host and every subdomain.  Rules are a list that people
    keep: the expression grows with it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(chars: Column, n: int) -> Column:
    gram = F.transform(chars, lambda x, i: F.concat(x, *(F.get(chars, i + k) for k in range(1, n))))
    return F.filter(gram, lambda x: x.isNotNull())


def url_grams(df: DataFrame, host: str, path: str, output: str) -> DataFrame:
    """Add the character n-grams of host and path, the two told apart."""
    chars = {"_host": "h^", "_path": "p^"}
    df = df.withColumns({c: F.filter(F.split(F.concat(F.lit(mark), F.col(of), F.lit("$")), ""), lambda x: x != "")
                         for (c, mark), of in zip(chars.items(), (host, path))})
    grams = [_grams(F.col(c), n) for c in chars for n in GRAMS]
    return df.withColumn(output, F.concat(*grams)).drop(*chars)


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block) to every row.

    ``labelled`` has columns url and label (1: block, 0: allow); it is small, and
    rows with a null are ignored.  The longest fitting rule decides; other URLs
    are blocked when the classifier's probability is over one half, and allowed
    when nothing is labelled.  A null URL has an empty host and path.  Columns
    of ``urls`` with an added column's name are replaced.
    """
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    train = (labelled.dropna(subset=["url", "label"])
             .select(url_host(F.col("url")).alias("_h"), url_path(F.col("url")).alias("_p"), F.col("label").cast("double")))
    train = hashing.transform(url_grams(train, "_h", "_p", "_grams")).select("_features", "label").cache()
    added = ("host", "path", "rule", "block_score", "verdict")
    row = F.struct(*(F.col(f"`{c}`") for c in urls.columns if c.lower() not in added))  # inside, no name can clash with those used here
    judged = urls.select(row.alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    if train.isEmpty():
        score = F.lit(0.0)
    else:
        model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=1e-3, maxIter=50,
                                   probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted").fit(train)
        judged = model.transform(hashing.transform(url_grams(judged, "host", "path", "_grams")))
        score = vector_to_array("_probability")[1]
    train.unpersist()
    judged = judged.withColumn("block_score", score)
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(verdict, learned)).select("row.*", *added)
