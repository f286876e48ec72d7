"""Repeated runs change nothing: versions, compaction, admission. Messages here are made up for the test."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tickerlens.functions.display import fixed, round_half_even
from tickerlens.plans.tracking import seed_pending, track_tickers, track_users
from tickerlens.sources.messages import classify_post_messages
from tickerlens.sources.serving import read_serving
from tickerlens.sources.tables import KeyedTable
from tickerlens.sources.topics import publish, read_topic


def test_compacting_twice_and_replaying_keep_all_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    rows = spark.range(5)
    table.write_version(rows, 0)
    table.write_version(rows.select((F.col("id") + 5).alias("id")), 1)
    for _ in range(2):
        table.compact(rows.schema, lambda df: df)
        table.write_version(rows, 1)
        assert sorted(r.id for r in table.read_versions(rows.schema).collect()) == list(range(10))


def test_a_long_history_of_commits_is_not_read_again(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    rows = spark.range(1)
    for version in range(6):
        table.write_version(rows, version)
        table.compact_when_due(version, 2, rows.schema, lambda df: df)
    assert len(table._commit_rows()) == 2 and table.next_version() == 6
    assert table.read_versions(rows.schema).count() == 6


def test_a_replayed_publish_adds_no_messages(spark, tmp_path):
    values = spark.range(3).select(F.col("id").cast("string").alias("value"))
    first = publish(values, str(tmp_path), name="batch-0")
    files = {p.name for p in Path(first).glob("part-*")}
    assert publish(values, str(tmp_path), name="batch-0") == first
    assert {p.name for p in Path(first).glob("part-*")} == files


def test_a_second_admission_accepts_nothing(spark, sf001, tmp_path):
    for job in (track_tickers, track_users):
        paths = {"registry_path": f"{tmp_path}/{job.__name__}", "cells_path": f"{tmp_path}/cells-{job.__name__}"}
        assert job(spark, sf001, **paths).count() > 0
        assert job(spark, sf001, **paths).count() == 0


def test_seeds_are_inserted_once(spark, sf001, tmp_path):
    cells = f"{tmp_path}/cells"
    seeds = seed_pending(spark, sf001, cells_path=cells)
    inserted = read_serving(spark.read.parquet(cells))
    assert seeds.count() == inserted.count() > 0
    assert inserted.filter("NOT pending").count() == 0
    assert seed_pending(spark, sf001, cells_path=cells).count() == 0


def test_only_a_single_object_is_a_message(spark):
    one = '{"id_str": "1", "text": "a"}'
    values = [one, f"\t{one}\n", one + one, one + " junk}", f"{one}, {one}"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string").withColumn("landed_at", F.current_timestamp())
    assert [r._ok for r in classify_post_messages(rows).orderBy("msg_id").collect()] == [True, True, False, False, False]


def test_half_a_unit_rounds_by_its_binary_value(spark):
    x = spark.createDataFrame([(0.0005,), (-0.0005,), (0.0625,), (0.0015,)], "x double")
    assert [tuple(r) for r in x.select(fixed(F.col("x"), 3), round_half_even(F.col("x"), 3)).collect()] == [
        (f"{v:.3f}", float(f"{v:.3f}")) for v in (0.0005, -0.0005, 0.0625, 0.0015)]
