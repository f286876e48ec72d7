"""Tracking requests: admit new tickers and authors, seed placeholder rows, record them.

The steps are ordered so that a run interrupted at any point can simply be run again:

1. the accepted rows are computed and stored once under the run folder (ids must not be assigned
   twice, and three writers use them);
2. placeholders are appended for every tracked or accepted key that still has no cell in a store
   it belongs to - an anti join against the store, so a repeated run adds nothing;
3. the accepted rows are appended to the registry last. Until that commit a rerun admits the same
   requests with the same ids; after it, a rerun admits nothing and finds every key seeded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerlens.operators.registry import admit_tickers, admit_users, missing_rows
from tickerlens.schemas import POST_MEASURES, QUOTE_MEASURES
from tickerlens.session import new_run_folder
from tickerlens.sources.messages import encode_quotes
from tickerlens.sources.payloads import history_bars
from tickerlens.sources.serving import rows_to_cells
from tickerlens.sources.tables import read_if_present, read_table
from tickerlens.sources.topics import publish
from tickerlens.streaming.ingest import ingest_quotes
from tickerlens.streaming.sources import topic_stream

_STORE_MEASURES = {"batch_posts": POST_MEASURES, "speed_posts": POST_MEASURES[:3],
                   "batch_quotes": QUOTE_MEASURES, "speed_quotes": QUOTE_MEASURES}


def seed_cells(seeds: DataFrame) -> DataFrame:
    """Placeholder cells (``computing``) for each seeded (store, key), one per measure of the store."""
    out = None
    for store, measures in _STORE_MEASURES.items():
        rows = seeds.filter(F.col("store") == store).select(
            "row_key", "pending", *[F.lit(None).cast("double").alias(m) for m in measures])
        cells = rows_to_cells(rows, store, "row_key", measures)
        out = cells if out is None else out.unionByName(cells)
    return out


def _cells_so_far(spark: SparkSession, cells: DataFrame, cells_path: str) -> DataFrame:
    """The serving cells plus any placeholders appended by earlier runs to ``cells_path``."""
    added = read_if_present(spark, cells_path, cells.schema)
    return cells if added is None else cells.unionByName(added)


def _registry_so_far(spark: SparkSession, registry: DataFrame, registry_path: str) -> DataFrame:
    """The registry plus the rows that earlier runs accepted into ``registry_path``."""
    added = read_if_present(spark, registry_path, registry.schema)
    return registry if added is None else registry.unionByName(added).distinct()


def _admit(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, run: str, registry_path: str,
           cells_path: str, seeds_of, before_enrolment: Callable[[DataFrame], None] | None = None) -> DataFrame:
    accepted.write.parquet(f"{run}/accepted")
    stored = spark.read.schema(accepted.schema).parquet(f"{run}/accepted")
    rejected.write.parquet(f"{run}/rejected")
    seed_cells(seeds_of(stored)).write.mode("append").parquet(cells_path)
    if before_enrolment:
        before_enrolment(stored)
    stored.write.mode("append").parquet(registry_path)
    return stored


def seed_pending(spark: SparkSession, tables_dir: str, cells_path: str | None = None) -> DataFrame:
    """Give every tracked key without any serving cell in one of its stores a placeholder there; returns the seeds.

    The placeholders are appended to ``cells_path`` (by default a folder of a fresh run), and those
    already there count as existing cells, so a second run returns no rows.
    """
    run = new_run_folder(spark, "seed_pending")
    cells_path = cells_path or f"{run}/serving_cells"
    cells = _cells_so_far(spark, read_table(spark, tables_dir, "serving_cells"), cells_path)
    seeds = missing_rows(read_table(spark, tables_dir, "tracked_users"), read_table(spark, tables_dir, "tracked_tickers"), cells)
    seeds.write.parquet(f"{run}/seeds")
    stored = spark.read.schema(seeds.schema).parquet(f"{run}/seeds")
    seed_cells(stored).write.mode("append").parquet(cells_path)
    return stored


def track_tickers(spark: SparkSession, tables_dir: str, registry_path: str | None = None, cells_path: str | None = None,
                  before_enrolment: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Admit ticker requests; seed the quote stores, append accepted rows to the registry, keep rejects.

    ``registry_path`` and ``cells_path`` are the tables that receive the appends (by default, folders
    of a fresh run); placeholders already appended there count as existing cells. ``before_enrolment``
    gets the accepted rows before the registry does; if it fails, the next run admits them again.
    """
    run = new_run_folder(spark, "track_tickers")
    registry_path, cells_path = registry_path or f"{run}/tracked_tickers", cells_path or f"{run}/serving_cells"
    requests = read_table(spark, tables_dir, "track_requests")
    registry = _registry_so_far(spark, read_table(spark, tables_dir, "tracked_tickers"), registry_path)
    cells = _cells_so_far(spark, read_table(spark, tables_dir, "serving_cells"), cells_path)
    accepted, rejected = admit_tickers(requests, registry)
    no_users = spark.createDataFrame([], "user_id string")
    return _admit(spark, accepted, rejected, run, registry_path, cells_path,
                  lambda stored: missing_rows(no_users, registry.select("ticker").unionByName(stored.select("ticker")),
                                              cells), before_enrolment)


def onboard_tickers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take new tickers from request to usable history; returns each one's id and the extent of its history.

    Accepted tickers get placeholders, their backfilled bars go through the quote topic into the quote
    master, and then they are enrolled. All of it is kept under ``root``, and a second run there accepts
    and loads nothing.
    """
    root = root or new_run_folder(spark, "onboard_tickers")
    histories = read_table(spark, tables_dir, "quote_histories")

    def bars_of(accepted: DataFrame) -> DataFrame:
        return history_bars(histories.join(accepted.select("ticker"), "ticker", "left_semi"))

    def load(accepted: DataFrame) -> None:
        # The write is named after the accepted requests, so that a run that was stopped later on doesn't repeat it.
        requests = accepted.agg(F.bit_xor(F.xxhash64("id", "ticker"))).first()[0]
        if requests is None:
            return
        publish(encode_quotes(bars_of(accepted)), f"{root}/quote_topic", name=f"onboard{requests}")
        for query in ingest_quotes(topic_stream(spark, f"{root}/quote_topic"), f"{root}/quotes", f"{root}/quote_rejects",
                                   f"{root}/checkpoints", trigger_seconds=None):
            query.awaitTermination()

    accepted = track_tickers(spark, tables_dir, f"{root}/tracked_tickers", f"{root}/serving_cells", load)
    extent = bars_of(accepted).groupBy("ticker").agg(
        F.count_distinct("trading_day").alias("trading_days"), F.min("trading_day").alias("first_day"),
        F.max("trading_day").alias("last_day"))
    return accepted.join(extent, "ticker", "left").select(
        "id", "ticker", F.coalesce("trading_days", F.lit(0)).alias("trading_days"), "first_day", "last_day")


def track_users(spark: SparkSession, tables_dir: str, registry_path: str | None = None,
                cells_path: str | None = None) -> DataFrame:
    """Admit author requests; seed the post stores, append accepted rows to the registry, keep rejects."""
    run = new_run_folder(spark, "track_users")
    registry_path, cells_path = registry_path or f"{run}/tracked_users", cells_path or f"{run}/serving_cells"
    requests = read_table(spark, tables_dir, "track_requests")
    registry = _registry_so_far(spark, read_table(spark, tables_dir, "tracked_users"), registry_path)
    directory = read_table(spark, tables_dir, "user_directory")
    cells = _cells_so_far(spark, read_table(spark, tables_dir, "serving_cells"), cells_path)
    accepted, rejected = admit_users(requests, registry, directory)
    no_tickers = spark.createDataFrame([], "ticker string")
    return _admit(spark, accepted, rejected, run, registry_path, cells_path,
                  lambda stored: missing_rows(registry.select("user_id").unionByName(stored.select("user_id")),
                                              no_tickers, cells))
