"""The tracking registry: admitting new users and tickers, seeding placeholders, filtering feeds.

Admission is set-based: requests are keyed by their lower-cased name, known keys are removed with an
anti join, and the earliest request per new key is chosen by a ``min`` aggregate (partial, so a key
requested millions of times is still cheap). New registry ids continue after the largest existing
id in request order; ``number_in_order`` assigns them without moving all rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerlens.schemas import POST_STORES, QUOTE_STORES
from tickerlens.session import new_run_folder


def number_in_order(df: DataFrame, order_cols: Sequence[str], first: Column | int, name: str = "id",
                    slices: int | None = None) -> DataFrame:
    """Add consecutive numbers ``first, first + 1, ...`` following ``order_cols`` (unique per row).

    Rows are range-partitioned on the order, numbered within each slice, and shifted by the row count
    of the preceding slices; only one count per slice is combined across slices. The sliced rows are
    stored, since range bounds come from a sample and could differ between the counts and the rows.
    """
    spark = df.sparkSession
    slices = slices or spark.sparkContext.defaultParallelism
    folder = new_run_folder(spark, "numbering")
    sliced = df.repartitionByRange(slices, *order_cols).withColumn("_slice", F.spark_partition_id())
    sliced.write.parquet(folder)
    ranged = spark.read.schema(sliced.schema).parquet(folder)
    local = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols)))
    sizes = local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_before", F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    first_col = first if isinstance(first, Column) else F.lit(first)
    numbered = local.join(F.broadcast(offsets.select("_slice", "_before")), "_slice")
    return numbered.withColumn(name, (first_col + F.col("_before") + F.col("_n")).cast("long") - 1).drop(
        "_slice", "_n", "_before")


def next_id(registry: DataFrame) -> int:
    """The first free registry id: the largest existing id plus one (1 for an empty registry)."""
    top = registry.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def _requests(requests: DataFrame, kind: str) -> DataFrame:
    return (requests.filter(F.col("kind") == kind)
            .select("request_id", "requested_at", "name", F.lower("name").alias("key")))


def _earliest_per_key(fresh: DataFrame) -> DataFrame:
    first = fresh.groupBy("key").agg(F.min(F.struct("requested_at", "request_id")).alias("f"))
    return first.select("key", F.col("f.requested_at").alias("requested_at"), F.col("f.request_id").alias("request_id"))


def _rejections(reqs: DataFrame, accepted_ids: DataFrame, reasons: list[tuple[Column, str]]) -> DataFrame:
    reason = F.lit("repeat of an earlier request")
    for cond, text in reversed(reasons):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    rejected = reqs.join(accepted_ids, "request_id", "left_anti")
    return rejected.select("request_id", "name", "requested_at", reason.alias("reason"))


def admit_tickers(requests: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows ``id, ticker, requested_at``, rejected requests with a reason)."""
    reqs = _requests(requests, "ticker")
    known = registry.select(F.col("ticker").alias("key")).distinct()
    fresh = reqs.filter(F.col("key") != "").join(known, "key", "left_anti")
    first = _earliest_per_key(fresh)
    accepted = number_in_order(first, ["requested_at", "request_id"], next_id(registry))
    marked = reqs.join(known.withColumn("_known", F.lit(True)), "key", "left")
    rejected = _rejections(marked, accepted.select("request_id"),
                           [(F.col("key") == "", "empty name"), (F.col("_known").isNotNull(), "already tracked")])
    return accepted.select("id", F.col("key").alias("ticker"), "requested_at"), rejected


def admit_users(requests: DataFrame, registry: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows ``id, username, user_id, requested_at``, rejected requests with a reason)."""
    reqs = _requests(requests, "user")
    known = registry.select(F.col("username").alias("key")).distinct()
    names = directory.select(F.lower("screen_name").alias("key"), "user_id")
    fresh = (reqs.filter(F.col("key") != "").join(known, "key", "left_anti")
             .join(names.select("key"), "key", "left_semi"))
    first = _earliest_per_key(fresh).join(names, "key", "inner")
    accepted = number_in_order(first, ["requested_at", "request_id"], next_id(registry))
    marked = (reqs.join(known.withColumn("_known", F.lit(True)), "key", "left")
              .join(names.select("key", F.lit(True).alias("_listed")), "key", "left"))
    rejected = _rejections(marked, accepted.select("request_id"),
                           [(F.col("key") == "", "empty name"), (F.col("_known").isNotNull(), "already tracked"),
                            (F.col("_listed").isNull(), "unknown user")])
    return accepted.select("id", F.col("key").alias("username"), "user_id", "requested_at"), rejected


def missing_rows(users: DataFrame, tickers: DataFrame, cells: DataFrame) -> DataFrame:
    """(store, row_key, pending) for every tracked key with no cell at all in a store it belongs to."""
    wanted = (users.select(F.explode(F.array(*[F.lit(s) for s in POST_STORES])).alias("store"),
                           F.col("user_id").alias("row_key"))
              .unionByName(tickers.select(F.explode(F.array(*[F.lit(s) for s in QUOTE_STORES])).alias("store"),
                                          F.col("ticker").alias("row_key")))
              .filter(F.col("row_key").isNotNull()).distinct())
    keys = cells.select("store", F.col("row_key").cast("string").alias("row_key"))
    present = keys.filter(F.is_valid_utf8("row_key")).distinct()
    return wanted.join(present, ["store", "row_key"], "left_anti").withColumn("pending", F.lit(True))


def tracked_only(polls: DataFrame, users: DataFrame) -> DataFrame:
    """Polled statuses of tracked authors; a semi join, so a doubly listed author never multiplies rows."""
    return polls.join(users.select(F.col("user_id").alias("_uid")),
                      F.col("user.id_str") == F.col("_uid"), "left_semi")


def tracked_quotes(live: DataFrame, tickers: DataFrame) -> DataFrame:
    """Live quotes whose lower-cased symbol is a tracked ticker."""
    return live.join(tickers.select(F.col("ticker").alias("_t")), F.lower(F.col("symbol")) == F.col("_t"), "left_semi")
