"""Master appends, stored views and keyed upserts."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlens.operators.serving import upsert_rows
from tickerlens.schemas import POST_MASTER
from tickerlens.session import new_run_folder
from tickerlens.sources.tables import KeyedTable, materialize_view, write_master


def _posts(spark, n, day="2025-03-01"):
    return spark.createDataFrame([("t", dt.date.fromisoformat(day), str(i), "x", 1, 1, "u") for i in range(n)], POST_MASTER)


def test_master_appends_keep_duplicates_and_reset_empties(spark):
    path = new_run_folder(spark, "test_master")
    write_master(_posts(spark, 3), path, "tweet_date")
    write_master(_posts(spark, 3), path, "tweet_date")
    write_master(_posts(spark, 2, "2025-03-02"), path, "tweet_date")
    master = spark.read.parquet(path)
    assert master.count() == 8
    assert master.filter(F.col("tweet_date") == dt.date(2025, 3, 2)).count() == 2
    write_master(_posts(spark, 1), path, "tweet_date", reset=True)
    assert spark.read.parquet(path).count() == 1


def test_stored_view_is_replaced(spark):
    path = new_run_folder(spark, "test_view")
    materialize_view(_posts(spark, 3), path)
    assert materialize_view(_posts(spark, 2), path).count() == 2


def test_upsert_rules(spark):
    cols = "ticker string, pending boolean, count_trading_days double, sum_day_open double"
    current = spark.createDataFrame([("a", True, None, None), ("b", False, 1.0, 5.0), ("c", False, 1.0, 7.0)], cols)
    updates = spark.createDataFrame([("a", 1.0, 3.0), ("b", 1.0, None), ("d", 1.0, 9.0)],
                                    "ticker string, count_trading_days double, sum_day_open double")
    got = {r.ticker: tuple(r[1:]) for r in upsert_rows(current, updates, "ticker",
                                                        ["count_trading_days", "sum_day_open"]).collect()}
    assert got == {"a": (False, 1.0, 3.0), "b": (False, 1.0, 5.0), "c": (False, 1.0, 7.0), "d": (False, 1.0, 9.0)}


def test_keyed_table_replay_rewrites_its_own_version(spark):
    table = KeyedTable(spark, new_run_folder(spark, "test_keyed"))
    schema = _posts(spark, 1).schema
    table.write_version(_posts(spark, 2), 0)
    table.write_version(_posts(spark, 3), 1)
    table.write_version(_posts(spark, 3), 1)
    assert table.committed_versions() == [0, 1]
    assert table.read_versions(schema).count() == 5
    assert table.latest(schema).count() == 3
    assert table.latest_per_key(schema, ["tweet_id"]).count() == 3


def test_positional_orc_master_reads_with_names(spark):
    from tickerlens.sources.tables import read_master
    path = new_run_folder(spark, "test_orc")
    legacy = _posts(spark, 2).toDF(*[f"col{i}" for i in range(7)])
    legacy.write.orc(path)
    df = read_master(spark, path, "posts", fmt="orc")
    assert df.columns == POST_MASTER.names and df.count() == 2
