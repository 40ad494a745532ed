"""From raw documents to a training mix.

Each stage takes what the one before it kept. The stages can be run by themselves, and ``run`` applies all
of them, writing each result to the cluster's shared folder so that a failure costs one stage at most.

Rows need no id of their own: a null or repeated doc_id loses and multiplies nothing. Columns of the documents
keep their values, whatever their names; only those named like a result of the source mix give way to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import decontamination, jaccard_join, language_id, mixing, substring_dedup
from railboard.llm.components import shared_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has labels for; texts without any letter go."""
    found = language_id.identify(_packed(docs, "text"), language_id.learn_profiles(docs))
    return _unpacked(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs, "text")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    rows = _numbered(spark, docs)
    groups = jaccard_join.near_duplicate_groups(rows.select("row", "doc.text"), "row")
    ids = rows.select("row", "doc.doc_id").join(groups, F.col("row") == F.col("id"))
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that stand earlier; those of which nothing is left go."""
    out = substring_dedup.remove_repeated_passages(_packed(docs, "doc_id", "text")).where("n_removed < n_words")
    return _unpacked(out, docs, "doc_id", "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _unpacked(decontamination.without_leaks(_packed(docs, "text"), benchmark), docs, "text")


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix uses, each with the number of its words that the mix takes, repeats counted."""
    rows, results = _numbered(spark, docs), ["size", "source_size", "target", "taken"]
    sized = rows.select("row", "doc.text", "doc.source", F.coalesce("doc.doc_id", "row").alias("order"))
    mix = mixing.mix_sources(sized, "row", order_col="order").where("taken > 0")
    own = [F.col("doc").getField(c).alias(c) for c in docs.drop(*results).columns]
    return rows.join(mix, F.col("row") == F.col("id")).select(*own, *results)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Columns row, a number of its own for each row, and doc; stored, so that each reading finds the same numbers."""
    path = f"{shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def _packed(docs: DataFrame, *own: str) -> DataFrame:
    """The columns own, and all others in one, where they cannot clash with what an operator adds."""
    return docs.select(*own, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in own)).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame, *own: str) -> DataFrame:
    """The columns of docs in their order."""
    return packed.select(*(F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in docs.columns))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("benchmark leaks", no_benchmark_leaks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in folder."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
