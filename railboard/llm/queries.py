"""One query for each operator, over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.llm import class_model, decontamination, html_text, jaccard_join, language_id, lexical_search, mixing, quality_classifier, quality_rules, substring_dedup, suffix_dedup, url_filter


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def substring_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how many of its words stand earlier in the corpus, and a digest of the rest."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce(substring_dedup.joined_words(F.col("text")), F.lit("")).cast("binary"), 256)
    return substring_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def suffix_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how many of its bytes stand earlier in the corpus, and a digest of the rest."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit(b"")), 256)
    out = suffix_dedup.remove_repeated_strings(docs)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"))


def jaccard_join_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document: four-word shingles, similarity of 0.85 or more."""
    docs = _read(spark, folder, "documents")
    return jaccard_join.near_duplicate_groups(docs, width=4, percent=85).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document how much of it stands in the benchmark, and a digest of the items it repeats."""
    out = decontamination.find_leaks(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that language profiles never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles of the documents that aren't held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(~held_out()))
    out = language_id.identify(docs.select("doc_id", "text"), profiles)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(_read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    out = quality_rules.judge(_read(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The trained quality score of each document, and whether it is kept."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    out = quality_classifier.score(docs, quality_classifier.train(docs))
    return out.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of each page's URL; pages labelled as poor or toxic teach the learnt rules."""
    labels = _read(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.expr("quality = 0 or toxic = 1").alias("bad"))
    return url_filter.judge(_read(spark, folder, "pages"), labels, URL_RULES).withColumnRenamed("id", "page_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page as plain text."""
    out = html_text.main_text(_read(spark, folder, "pages"), html_text.train())
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    found = lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document by word classes; a tenth of all documents is never learnt from."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    tenth = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return class_model.score(docs, tenth).select("doc_id", tenth.alias("held_out"), *class_model.RESULTS)
