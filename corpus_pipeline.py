"""Prepare a text corpus for training: quality, boilerplate, near copies, benchmark leaks, packing.

Every stage takes rows with nulls in any column, a null text as an empty one, and
columns of any name.  Repeated rows share their fate.  An empty table stays empty.

``python corpus_pipeline.py <folder of tables>`` runs all stages on
``documents`` and prints where the packed corpus lies.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import decontamination, packing, quality, similarity, templates
from tablelens.llm.encoding import id_type, token_pieces, tokenizer_path
from tablelens.llm.jobs import KEPT_FROM, SEQUENCE_TOKENS
from tablelens.sources.tables import new_run_dir, read_table


def _key(docs: DataFrame) -> Column:
    """The document's id; rows without one get an id made from their text, above all ordinary ones."""
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return F.coalesce(docs["doc_id"].cast("long"), made)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose key is in ``dropped``, a table of one column."""
    return docs.join(dropped, _key(docs) == dropped[0], "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose learned quality score is not low; an empty text is scored like any other."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1")
    model = quality.fit_quality(docs, good)
    return docs.filter(model.column(F.col("text")) >= KEPT_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines whose template recurs across documents."""
    cleaned = templates.drop_template_lines(docs).drop("n_dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near copies, the one with the smallest id.

    A copy without an id goes if one with an id stays.  Texts without words are
    copies of nothing, so they stay.
    """
    parts = similarity.similar_documents(docs.select(_key(docs).alias("doc_id"), "text"))
    return _without(docs, parts.filter("component_id != doc_id").select(F.col("doc_id").alias("copy")).distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or edited; those without a text or an id are judged too."""
    leaks = decontamination.find_leaks(docs.select(_key(docs).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias("leak")).distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids, in the smallest type that holds the vocabulary, and their places in training sequences."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, 1, SEQUENCE_TOKENS, id_type(tokenizer))
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("near-copy join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
