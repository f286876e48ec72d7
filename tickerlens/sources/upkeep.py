"""Upkeep of the master tables: the small files that ingestion leaves are merged, day by day.

A merge copies the rows of a day's small files into a few larger ones in a fresh folder beside the master.
Then one small log file, which appears as a whole or not at all, names the new folder and the files that it
stands for. ``read_merged`` skips these, so it sees each row once before, during and after a merge, and a
merge that is stopped midway changes nothing. Streams go on appending meanwhile. Replaced files stay on
storage until you retire them; ``replaced_files`` lists them. Run one merge of a master at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tickerlens.schemas import POST_MASTER, QUOTE_MASTER
from tickerlens.session import new_run_folder
from tickerlens.sources.tables import read_if_present

TARGET_BYTES = 128 << 20
_LOG = T.StructType([T.StructField("run", T.StringType()), T.StructField("file", T.StringType())])


def _merged_folder(path: str) -> str:
    return f"{path.rstrip('/')}_merged"


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``run, file``: every file of the master at ``path`` that a merge has replaced, as ``day folder/file name``."""
    log = read_if_present(spark, f"{_merged_folder(path)}/_merges", _LOG)
    return spark.createDataFrame([], _LOG) if log is None else log


def _rows_with_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The master's rows with ``_file``, ``_bytes`` (of that file) and ``_merged``, whether a merge wrote it.

    The names of replaced files reach the driver, which lists all files of a table in any case.
    """
    log = replaced_files(spark, path).collect()
    runs, replaced = sorted({r.run for r in log}), [r.file for r in log]
    # The last two parts of a path tell files apart, whatever address the master is read by.
    file = F.substring_index("_metadata.file_path", "/", -2)

    def current(rows: DataFrame, merged: bool) -> DataFrame:
        return rows.where(~file.isin(replaced)).select(*schema.names, file.alias("_file"), F.col("_metadata.file_size").alias("_bytes"),
                                                       F.lit(merged).alias("_merged"))

    rows = current(spark.read.schema(schema).parquet(path), False)
    if runs:
        with_run = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        merged = spark.read.schema(with_run).parquet(_merged_folder(path)).where(F.col("run").isin(runs))
        rows = rows.unionByName(current(merged, True))
    return rows


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of the master at ``path`` once, from merged files where there are any."""
    return _rows_with_files(spark, path, schema).select(*schema.names)


def merge_small_files(spark: SparkSession, path: str, schema: T.StructType, day_col: str,
                      target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge each day's files below ``target_bytes`` if that makes them fewer: ``day, records, files_before, files_after``.

    Days are left alone unless small files were appended since their last merge, so a second run rewrites
    nothing. Rows without a day form a day of their own. However large the master is, a task merges files
    of about one and a half times ``target_bytes`` at most. Files that are appended meanwhile are not counted.
    """
    rows = _rows_with_files(spark, path, schema)
    small = F.col("_bytes") < target_bytes
    # Row counts come from the files' footers, which are read once.
    listing = new_run_folder(spark, "master_files")
    rows.groupBy(F.col(day_col).alias("day"), "_file", "_bytes", "_merged").count().write.parquet(listing)
    files = spark.read.parquet(listing)
    days = files.groupBy("day").agg(
        F.sum("count").alias("records"), F.count(F.lit(1)).alias("files_before"), F.count_if(small).alias("small"),
        F.sum(F.when(small, F.col("_bytes"))).alias("bytes"), F.bool_or(small & ~F.col("_merged")).alias("appended"))
    days = days.withColumn("parts", F.ceil(F.col("bytes") / target_bytes))
    # One row for each day of the calendar.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    due = days.where("appended AND small > parts").select(
        F.col("day").alias("_day"), "parts", "bytes", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    chosen = files.where(small).join(due, F.col("day").eqNullSafe(F.col("_day"))).select("_file", "_bytes").collect()
    files_after = F.col("files_before")
    if chosen:
        run, names = uuid.uuid4().hex[:12], [r["_file"] for r in chosen]
        # Numbered as they are read, so that a day of several parts is cut evenly whatever its rows hold.
        numbered = rows.where(F.col("_file").isin(names)).withColumn("_row", F.monotonically_increasing_id())
        # One row for each day of the calendar is broadcast at most.
        dealt = numbered.join(F.broadcast(due), F.col(day_col).eqNullSafe(F.col("_day"))).withColumn("_part", F.pmod("_row", "parts"))
        # Laid end to end, the parts are dealt by where they start: each task takes those of one stretch. A day's
        # parts are longer than half the target if there are several, so each gets a task and a file of its own.
        total = sum(r["_bytes"] for r in chosen)
        stretch = max(1, min(target_bytes // 2, total // int(spark.conf.get("spark.sql.shuffle.partitions"))))
        task = F.floor((F.col("before") + F.col("bytes") * F.col("_part") / F.col("parts")) / stretch).cast("int")
        merged = dealt.repartitionById(total // stretch + 1, task).select(*schema.names)
        folder = f"{_merged_folder(path)}/run={run}"
        merged.write.partitionBy(day_col).parquet(folder)
        log = spark.createDataFrame([(run, name) for name in names], _LOG)
        log.coalesce(1).write.mode("append").parquet(f"{_merged_folder(path)}/_merges")
        # As binary files, each is one row and none is opened. All small files of a merged day are replaced.
        written = spark.read.format("binaryFile").load(folder).groupBy(F.col(day_col).cast(schema[day_col].dataType).alias("_day")).agg(
            F.count(F.lit(1)).alias("written"))
        days = days.join(written, F.col("day").eqNullSafe(F.col("_day")), "left")
        files_after = F.when(F.col("written").isNull(), files_after).otherwise(files_after - F.col("small") + F.col("written"))
    return days.select("day", "records", "files_before", files_after.alias("files_after"))


def compact_masters(spark: SparkSession, posts_path: str, quotes_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``merge_small_files`` for the post and the quote master; ``master`` tells their days apart."""
    posts = merge_small_files(spark, posts_path, POST_MASTER, "tweet_date", target_bytes)
    quotes = merge_small_files(spark, quotes_path, QUOTE_MASTER, "trading_day", target_bytes)
    both = posts.withColumn("master", F.lit("posts")).unionByName(quotes.withColumn("master", F.lit("quotes")))
    return both.select("master", "day", "records", "files_before", "files_after")
