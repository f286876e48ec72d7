"""Which stored snapshots are still needed, by readers or by later snapshots that build on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickerlens.session import new_run_folder


def snapshots_in_use(snapshots: DataFrame, reads: DataFrame) -> DataFrame:
    """``snapshot_id`` of the newest complete snapshot of each name, those being written, and those of running readers.

    A reader runs from its first ``start`` event until it logs an ``end``, whatever the order of the events.
    """
    complete = snapshots.filter("state = 'complete'")
    newest = complete.groupBy("name").agg(F.max("started_at").alias("started_at"))
    latest = complete.join(newest, ["name", "started_at"], "left_semi").select("snapshot_id")
    running = reads.filter("event = 'start'").join(reads.filter("event = 'end'").select("read_id"), "read_id", "left_anti")
    return (latest.unionByName(snapshots.filter("state = 'writing'").select("snapshot_id"))
            .unionByName(running.select("snapshot_id")).filter("snapshot_id is not null").distinct())


def with_bases(snapshots: DataFrame, needed: DataFrame) -> DataFrame:
    """``snapshot_id, base_id, needed``: whether a snapshot is in ``needed`` or one of these builds on it, at any remove.

    In each round every needed snapshot marks the one its pointer leads to, and then all pointers are doubled, so
    a chain of some hundred bases takes eight rounds. Each round is stored, which keeps plans short.
    """
    spark = snapshots.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "snapshot_chains")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    marked = needed.select("snapshot_id", F.lit(True).alias("needed"))
    state = stored(snapshots.select("snapshot_id", F.col("base_id").alias("to")).join(marked, "snapshot_id", "left")
                   .select("snapshot_id", "to", F.coalesce("needed", F.lit(False)).alias("needed")))
    total, reach = state.count(), 1
    # Pointers that have left the table lead nowhere; in a table whose bases form a circle they never do.
    while reach <= total and not state.filter("to is not null").isEmpty():
        reached = state.filter("needed and to is not null").select(F.col("to").alias("snapshot_id"), F.lit(True).alias("reached")).distinct()
        onward = state.select(F.col("snapshot_id").alias("to"), F.col("to").alias("next"))
        state = stored(state.join(reached, "snapshot_id", "left").join(onward, "to", "left").select(
            "snapshot_id", F.col("next").alias("to"), (F.col("needed") | F.col("reached").isNotNull()).alias("needed")))
        reach *= 2
    return state.select("snapshot_id", "needed")


def retired_snapshots(snapshots: DataFrame, reads: DataFrame) -> DataFrame:
    """``snapshot_id, name, path, bytes`` of every snapshot that is neither in use nor a base of one in use."""
    kept = with_bases(snapshots, snapshots_in_use(snapshots, reads)).filter("needed")
    return snapshots.join(kept, "snapshot_id", "left_anti").select("snapshot_id", "name", "path", "bytes")
