"""The corpus jobs: each reads its tables from a folder, applies one operator to them and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.decontamination import mark_leaks
from tickerlens.llm.exact_search import exact_top_k
from tickerlens.llm.licenses import scan_licenses
from tickerlens.llm.line_templates import drop_recurring_lines
from tickerlens.llm.mixing import mix_sources
from tickerlens.llm.near_duplicates import near_duplicates
from tickerlens.llm.quality import fit_quality, score_quality
from tickerlens.llm.repeated_passages import remove_repeated_passages
from tickerlens.llm.samples import fold
from tickerlens.llm.sharding import balanced_shards
from tickerlens.llm.simhash_groups import simhash_groups
from tickerlens.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    The classifier learns from two thirds of the labelled documents; ``held_out`` marks the fold it never saw.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, toxic_passages``.

    The model learns from three quarters of the labelled documents; ``held_out`` marks the fold it never saw.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_passages")


#: Documents that score at least this count as toxic.
TOXIC = 0.3


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85).drop("text_hash")


def simhash_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits: ``doc_id, fingerprint, component_id``."""
    return simhash_groups(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that occur again anywhere.

    ``doc_id, n_words, n_removed, kept_sha256`` (of the words left, joined by single spaces), ``removed``.
    """
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in ten or more documents: ``doc_id, text, n_lines, n_dropped``."""
    return drop_recurring_lines(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weights 1, 2, 3 takes of every document.

    ``doc_id, size, source_size, target, taken`` (sizes in words; the target is that of the document's source).
    """
    mix = mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others: ``query_id, rank, vec_id, score``."""
    vectors = _table(spark, tables_dir, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the law that the shards keep is ``bytes``;
    shards are not assigned by key, so ``grown_shard`` is null.
    """
    shards = balanced_shards(_table(spark, tables_dir, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row for each pair, ``doc_id, item_id, matched_words``."""
    marked = mark_leaks(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), F.col("leak.words").alias("matched_words"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents declare: ``doc_id, license, dice, places``."""
    return scan_licenses(_table(spark, tables_dir, "documents"))
