"""Laws of the dedup views and the landing transformations."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from tests.compare import rows_of
from tickerlens.operators import posts as P, quotes as Q
from tickerlens.schemas import POST_MASTER, QUOTE_MASTER, STATUS_POLL
from tickerlens.sources.payloads import flatten_statuses, history_bars

small_text = st.sampled_from([None, "a", "b"])
small_day = st.sampled_from([None, dt.date(2025, 3, 1), dt.date(2025, 3, 2)])
small_num = st.one_of(st.none(), st.integers(0, 5))


def _multiset(df):
    return sorted(rows_of(df), key=repr)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(small_text, small_day, small_text, small_text, small_num, small_num, small_text),
                min_size=1, max_size=12), st.randoms())
def test_post_dedup_ignores_order_and_redelivery(spark, rows, rnd):
    shuffled = rows + rnd.sample(rows, k=len(rows) // 2)
    rnd.shuffle(shuffled)
    a = P.normalize_posts(spark.createDataFrame(rows, POST_MASTER))
    b = P.normalize_posts(spark.createDataFrame(shuffled, POST_MASTER))
    assert _multiset(a) == _multiset(b)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), small_day, st.floats(1, 5), st.floats(1, 5), st.floats(1, 5),
                          st.floats(1, 5), small_num, st.sampled_from([1.0, 2.0, 3.0])), min_size=1, max_size=12))
def test_latest_bar_ignores_older_versions(spark, rows):
    base = spark.createDataFrame(rows, QUOTE_MASTER)
    older = spark.createDataFrame([(t, d, o, h, lo, c, v, r - 10.0) for t, d, o, h, lo, c, v, r in rows], QUOTE_MASTER)
    assert _multiset(Q.normalize_quotes(base)) == _multiset(Q.normalize_quotes(base.unionByName(older)))


def test_five_year_range_from_leap_day(spark):
    days = [dt.date(2019, 2, 27), dt.date(2019, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    df = spark.createDataFrame([("a", d, 1.0, 1.0, 1.0, 1.0, 1, 1.0) for d in days], QUOTE_MASTER)
    got = [r.trading_day for r in Q.quotes_history_range(df, "2024-02-29").orderBy("trading_day").collect()]
    assert got == [dt.date(2019, 2, 28), dt.date(2024, 2, 29)]


def test_backfill_drops_invalid_and_too_old_days(spark):
    landed = dt.datetime(2024, 2, 29, 12, tzinfo=dt.timezone.utc)
    entries = [("2019-02-27", 1.0), ("2019-02-28", 2.0), ("2021-02-29", 3.0), ("2024-02-29", None), ("2024-03-01", 5.0)]
    days = [{"day": d, "open": o, "high": o, "low": o, "close": o, "volume": 7} for d, o in entries]
    df = spark.createDataFrame([("abc", landed, days)],
                               "ticker string, landed_at timestamp, days array<struct<day:string,open:double,"
                               "high:double,low:double,close:double,volume:bigint>>")
    got = history_bars(df).orderBy("trading_day").collect()
    assert [(r.trading_day, r.day_open) for r in got] == [(dt.date(2019, 2, 28), 2.0), (dt.date(2024, 2, 29), None)]
    assert got[0].received == landed.timestamp()


def test_status_times_are_utc_text_in_any_session_zone(spark):
    created = dt.datetime(2025, 3, 2, 23, 30, 5, tzinfo=dt.timezone.utc)
    # 05:30 UTC on 2024-11-03 is 01:30 in New York, an hour that occurs twice there.
    fold = dt.datetime(2024, 11, 3, 5, 30, 0, tzinfo=dt.timezone.utc)
    # Made-up polled statuses.
    df = spark.createDataFrame([(created, created, "1", "t", 1, 2, ("9", "n")),
                                (fold, fold, "2", "t", 1, 2, ("9", "n"))], STATUS_POLL)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Los_Angeles", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = {r.id_str: r for r in flatten_statuses(df).collect()}
            assert (rows["1"].created_at, rows["1"].created_at_day, rows["1"].user_id) == (
                "2025-03-02T23:30:05", "2025-03-02", "9")
            assert (rows["2"].created_at, rows["2"].created_at_day) == ("2024-11-03T05:30:00", "2024-11-03")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_day_sensitive_jobs_do_not_depend_on_the_session_zone(spark, odd):
    from pyspark.sql import functions as F
    from tickerlens.plans import jobs

    def snapshot(job):
        df = job(spark, odd)
        cols = [F.col(c).cast("long").alias(c) if t.startswith("timestamp") else F.col(c) for c, t in df.dtypes]
        return sorted(map(repr, df.select(*cols).collect()))

    picked = [jobs.land_status_polls, jobs.land_live_quotes, jobs.backfill_quote_history, jobs.speed_posts,
              jobs.speed_posts_compat, jobs.weekly_quote_report]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([snapshot(job) for job in picked])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
