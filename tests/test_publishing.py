"""Publishing into the serving store, and which snapshots can go. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of
from tickerlens.operators.retention import retired_snapshots
from tickerlens.plans import jobs, publishing
from tickerlens.session import new_run_folder
from tickerlens.sources.tables import read_table


def test_reports_show_what_was_just_published(spark, odd):
    store = new_run_folder(spark, "test_cells")
    assert sorted(rows_of(publishing.stored_quote_report(spark, odd, store)), key=repr) == sorted(rows_of(jobs.stored_quote_report(spark, odd)), key=repr)
    first = publishing.publish_serving_cells(spark, odd, store=store)
    rows = {r.key: r for r in first.where("store = 'batch_posts'").collect()}
    published = {r.user_id: r for r in jobs.publish_post_serving(spark, odd).where("user_id is not null").collect()}
    assert {k: (r.count_tweets, r.sum_retweets, r.sum_sentiment) for k, r in rows.items()} == {
        k: (r.count_tweets, r.sum_retweets, r.sum_sentiment) for k, r in published.items()}
    # The mean mood is that of the batch rows, whatever the speed rows say.
    shown = {r.user_id: r.sum_sentiment for r in publishing.stored_post_report(spark, odd, store=store).collect()}
    assert all(float(shown[k]) == round(r.sum_sentiment, 3) for k, r in published.items() if r.sum_sentiment is not None)
    again = publishing.publish_serving_cells(spark, odd, store=store)
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(first), key=repr)
    cells, now = (df.where(~F.col("store").isin(publishing.BATCH_STORES)) for df in (
        read_table(spark, odd, "serving_cells"), publishing.current_cells(spark, odd, store)))
    assert cells.exceptAll(now).isEmpty() and now.exceptAll(cells).isEmpty()


def test_only_finite_measures_of_known_keys_become_cells(spark):
    authors = spark.createDataFrame([("é", 2, None, 3, float("nan")), (None, 1, 1, 1, 1.0)],
                                    "user_id string, count_tweets long, sum_retweets long, sum_favorited long, sum_sentiment double")
    tickers = spark.createDataFrame([("t", 1, 0.1, float("inf"), 1e-9, None, -0.5, 1e12)],
                                    "ticker string, count_trading_days long, sum_day_open double, max_day_high double, min_day_low double, "
                                    "sum_day_close double, sum_day_change double, sum_day_volume double")
    cells = {(r.row_key.decode(), r.cell.decode()): float(r.value.decode()) for r in publishing.batch_cells(authors, tickers).collect()}
    assert cells == {("é", "weekly:count_tweets"): 2, ("é", "weekly:sum_favorited"): 3, ("t", "weekly:count_trading_days"): 1,
                     ("t", "weekly:sum_day_open"): 0.1, ("t", "weekly:min_day_low"): 1e-9, ("t", "weekly:sum_day_change"): -0.5,
                     ("t", "weekly:sum_day_volume"): 1e12}


def test_long_chains_and_circles_of_bases(spark):
    day = dt.datetime(2025, 1, 1)
    # Name a: a chain of 40, the newest complete. Name b: each of two builds on the other. Name c: an old version in use.
    rows = [(i, "a", day + dt.timedelta(i), "complete", i - 1 if i else None) for i in range(40)]
    rows += [(50, "b", day, "complete", 51), (51, "b", day, "failed", 50), (52, "b", day + dt.timedelta(1), "complete", None)]
    rows += [(60, "c", day, "failed", 999), (61, "c", day + dt.timedelta(1), "complete", 60), (62, "c", day + dt.timedelta(2), "writing", None),
             (63, "c", day + dt.timedelta(3), "complete", None), (64, "c", day, "complete", None), (65, "c", day + dt.timedelta(3), "complete", None)]
    snapshots = spark.createDataFrame([(i, n, t, s, b, f"/{i}", 1) for i, n, t, s, b in rows],
                                      "snapshot_id long, name string, started_at timestamp, state string, base_id long, path string, bytes long")
    reads = spark.createDataFrame([(1, "start", 61), (1, "start", 61), (2, "end", None), (2, "start", 64), (3, "start", None), (4, "start", 12345)],
                                  "read_id long, event string, snapshot_id long")
    assert {r.snapshot_id for r in retired_snapshots(snapshots, reads).collect()} == {50, 51, 64}
    left = snapshots.where(~F.col("snapshot_id").isin(50, 51, 64))
    assert retired_snapshots(left, reads).collect() == []
