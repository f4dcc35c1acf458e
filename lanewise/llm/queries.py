"""Jobs over a folder of tables: each takes (spark, data_dir) and returns one row per document or match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (centroids, decontaminate, language_id, language_model, main_text, packing, phrases, quality,
                          sharding, token_codes, toxicity)
from lanewise.llm.compression import fold
from lanewise.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held = fold(5, 0)
    learn = documents.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id").where(~held)
    score = toxicity.toxicity(toxicity.fit(learn))
    return documents.select("doc_id", held.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the line rules for every document."""
    return quality.clean_lines(_table(spark, data_dir, "documents")).drop("clean_text")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold texts of the benchmark table."""
    return decontaminate.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    held = fold(4, 2)
    known = language_id.language_dictionaries(documents.where(~held))
    found = documents.select("doc_id", held.alias("held_out"), language_id.language_of(known)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token codes and read them back."""
    path = scratch_path(spark, "token-codes")
    token_codes.write_codes(_table(spark, data_dir, "documents"), path)
    return token_codes.read_documents(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    held = fold(7, 2)
    return language_model.score_documents(documents, language_model.fit(documents.where(~held)), held)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = phrases.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spaces = f"[{quality.SPACES}]+"
    line = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(quality.SPACES)), spaces, " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(line, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_text(_table(spark, data_dir, "pages"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of eight centroids for every embedding."""
    return centroids.cluster(_table(spark, data_dir, "embeddings"))
