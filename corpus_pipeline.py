"""From raw documents to training shards: toxic texts out, one of each group of near duplicates, no benchmark
questions, sources mixed to their weights, and shards of equal size.

Each stage takes the documents that the stage before has kept, and the folder of the tables that it needs
besides. The columns stay those of the documents, to which the last stage adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.components import stored
from tickerlens.llm.decontamination import mark_leaks
from tickerlens.llm.jobs import TOXIC
from tickerlens.llm.mixing import mix_sources, take_copies
from tickerlens.llm.near_duplicates import without_near_duplicates
from tickerlens.llm.sharding import add_shards
from tickerlens.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the threshold; the model learns from those that people have labelled."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    marked = mark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or up to three times."""
    return take_copies(docs, mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its ``shard``, of 16 with near-equal bytes; copies of a text are together."""
    return add_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, each written to the shared work folder and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
