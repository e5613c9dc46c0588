"""The corpus operators applied to the tables of a folder, each with the settings used in production.

Every job takes the Spark session and a folder holding ``<table>.parquet`` and
reads whole tables.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import centroids, decontamination, identifiers, packing, quality, repeats, rules, similarity, templates, token_files, urls, whitening, windows
from tablelens.llm.encoding import token_pieces, tokenizer_path
from tablelens.sources.tables import new_run_dir, read_table

KEPT_FROM = 0.3
SEQUENCE_TOKENS, WINDOW_TOKENS = 4096, 2048
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
LABELLED_URLS = 20_000


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning.

    A document with a null id is in no fold, so it is not held out.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.filter((F.col("quality") == 1) & ~_held_out()))
    scored = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    URLs that a rule decides are the labelled examples for those that none fits;
    at most LABELLED_URLS of them, in hash order.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    host, path = urls.url_host(F.col("url")), urls.url_path(F.col("url"))
    ruled = pages.select("url", urls.rule_of(host, path, URL_RULES).alias("rule")).dropna()
    blocked = [rule for rule, verdict in URL_RULES.items() if verdict == "block"]
    labelled = (ruled.select("url", F.col("rule").isin(blocked).cast("int").alias("label")).distinct()
                .orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS))
    return urls.judge_urls(pages, URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict", "block_score")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def write_documents_as_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files and read them back, with a checksum per document."""
    docs = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, new_run_dir(spark, "token_files"), tokenizer_path("byte_bpe_50k.json"), 2)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, with its source as host."""
    return rules.apply_rules(read_table(spark, tables_dir, "documents")).drop("text")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the place and score of the copy."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines whose template recurs across documents."""
    docs = templates.drop_template_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "text", "n_dropped_lines")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of texts with five-word shingles at least 80% alike."""
    return similarity.similar_documents(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur elsewhere too, as a checksum of what is left."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, checksum and places of the personal identifiers in every document."""
    found = identifiers.find_identifiers(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, identifiers.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["order"].cast("int") - 1), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda x: x["order"] == k + 1)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(identifiers.KINDS)),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def pack_windows_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048 tokens without padding."""
    docs = read_table(spark, tables_dir, "documents")
    packed = windows.pack_windows(docs, tokenizer_path("byte_bpe_50k.json"), 1, WINDOW_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each, with the quality of the whole fit.

    ``deviation`` is null where it passes 64 bits.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                       "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster out of 40, with the tightness of the cluster and of all."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    return found.assigned.select("vec_id", "cluster", "distance", of_cluster(found.inertia, "long").alias("cluster_inertia"),
                                 F.lit(sum(found.inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
