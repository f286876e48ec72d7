"""Merging a master's small files. The rows are made up for the test."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tickerlens.schemas import QUOTE_MASTER
from tickerlens.sources.upkeep import merge_small_files, read_merged, replaced_files

DAYS = [dt.date(2025, 1, 2), dt.date(2025, 1, 3), None]


def append(spark, path, first, n, files=3):
    """Rows with repeats and NULLs, appended in several files to each day."""
    rows = [("abc" if i % 3 else None, DAYS[i % 7 % 3], 1.0, 2.0, 0.5, None, i % 5, float(i // 2)) for i in range(first, first + n)]
    spark.createDataFrame(rows, QUOTE_MASTER).repartition(files).write.mode("append").partitionBy("trading_day").parquet(path)


def contents(rows):
    return sorted(map(repr, rows.collect()))


def by_day(result):
    return {r.day: (r.records, r.files_before, r.files_after) for r in result.collect()}


def test_merging_keeps_every_row_and_repeats_change_nothing(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    append(spark, path, 0, 200)
    before = read_merged(spark, path, QUOTE_MASTER)
    rows = contents(before)
    first = by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day"))
    assert set(first) == set(DAYS) and {x[1:] for x in first.values()} == {(3, 1)}
    # A reader that began before the merge and one that begins now see the same rows.
    assert contents(before) == contents(read_merged(spark, path, QUOTE_MASTER)) == rows
    replaced = replaced_files(spark, path).count()
    second = by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day"))
    assert {day: (n, 1, 1) for day, (n, _, _) in first.items()} == second
    assert replaced_files(spark, path).count() == replaced == 9


def test_results_of_a_merge_read_no_rows_again(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    append(spark, path, 0, 60)
    for files_before in (3, 1):
        result = merge_small_files(spark, path, QUOTE_MASTER, "trading_day")
        assert {x[1:] for x in by_day(result).values()} == {(files_before, 1)}
        assert "day_close" not in result._jdf.queryExecution().toString()


def test_a_day_keeps_its_large_files_and_undated_rows_can_be_all(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    rows = [("abc", None, 1.0, 2.0, 0.5, None, i, float(i * i % 997)) for i in range(3000)]
    for part in (rows, rows[:2], rows[:2]):
        spark.createDataFrame(part, QUOTE_MASTER).coalesce(1).write.mode("append").partitionBy("trading_day").parquet(path)
    sizes = sorted(r.n for r in spark.read.parquet(path).select(F.col("_metadata.file_size").alias("n")).distinct().collect())
    merged = merge_small_files(spark, path, QUOTE_MASTER, "trading_day", target_bytes=sizes[-1])
    assert by_day(merged) == {None: (3004, 3, 2)}


def test_rows_appended_later_join_the_merged_ones(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    append(spark, path, 0, 60)
    merge_small_files(spark, path, QUOTE_MASTER, "trading_day")
    append(spark, path, 60, 60)
    rows = contents(spark.read.schema(QUOTE_MASTER).parquet(path).select(*QUOTE_MASTER.names))
    assert contents(read_merged(spark, path, QUOTE_MASTER)) == rows and len(rows) == 120
    assert {x[1:] for x in by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day")).values()} == {(4, 1)}
    assert contents(read_merged(spark, path, QUOTE_MASTER)) == rows


def test_an_unfinished_merge_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    append(spark, path, 0, 60)
    rows = contents(read_merged(spark, path, QUOTE_MASTER))
    # What a merge leaves behind that stopped before its log was written.
    spark.read.schema(QUOTE_MASTER).parquet(path).write.partitionBy("trading_day").parquet(f"{path}_merged/run=stopped")
    assert contents(read_merged(spark, path, QUOTE_MASTER)) == rows
    merge_small_files(spark, path, QUOTE_MASTER, "trading_day")
    assert contents(read_merged(spark, path, QUOTE_MASTER)) == rows


def test_large_days_get_several_files_and_settle(spark, tmp_path):
    path = f"{tmp_path}/quotes"
    append(spark, path, 0, 4000, files=16)
    size = spark.read.parquet(path).select(F.col("_metadata.file_size").alias("n")).agg(F.max("n")).first()[0]
    first = by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day", target_bytes=4 * size))
    assert all(1 <= after < before for _, before, after in first.values()) and max(x[2] for x in first.values()) > 1
    second = by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day", target_bytes=4 * size))
    assert {day: (n, after, after) for day, (n, _, after) in first.items()} == second


def test_no_task_merges_many_days_of_a_large_master(spark, tmp_path):
    """Days of equal size, two of which make a file's target size: a task merges two of them at most."""
    path, days = f"{tmp_path}/quotes", 60
    rows = [("abc", dt.date(2025, 1, 1) + dt.timedelta(i % days), 1.0, 2.0, 0.5, None, 5, 1.0) for i in range(2 * days)]
    for _ in range(2):
        spark.createDataFrame(rows, QUOTE_MASTER).coalesce(1).write.mode("append").partitionBy("trading_day").parquet(path)
    size = spark.read.parquet(path).select(F.col("_metadata.file_size").alias("n")).agg(F.max("n")).first()[0]
    merged = by_day(merge_small_files(spark, path, QUOTE_MASTER, "trading_day", target_bytes=4 * size))
    assert set(merged.values()) == {(4, 2, 1)} and len(merged) == days
    tasks = Counter(f.name.split("-")[1] for f in tmp_path.glob("quotes_merged/run=*/trading_day=*/*.parquet"))
    assert sum(tasks.values()) == days and max(tasks.values()) <= 2
