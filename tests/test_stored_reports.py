"""Hand-worked rows for the reports and merges over stored serving cells, and for gaps in histories."""

import datetime as dt

import pytest

from tickerlens.operators import quotes as Q, serving as V
from tickerlens.schemas import POST_MEASURES, QUOTE_MASTER, QUOTE_MEASURES
from tickerlens.sources.serving import read_serving

AS_OF = "2025-03-03"


def _cells(spark, stores):
    """Serving cells of {store: {key: {qualifier: value}}}; values may be text or raw bytes."""
    rows = [(store, key.encode(), f"weekly:{q}".encode(), v if isinstance(v, bytes) else str(v).encode())
            for store, keys in stores.items() for key, cells in keys.items() for q, v in cells.items()]
    return spark.createDataFrame(rows, "store string, row_key binary, cell binary, value binary")


def _posts(*values):
    return dict(zip(POST_MEASURES, values))


def _quotes(*values):
    return dict(zip(QUOTE_MEASURES, values))


@pytest.mark.parametrize("day, shown", [
    ("2025-03-03", ("4", "2,412", "13", "0.250", "0.125")),
    ("2025-03-02", ("2", "1,205", "9", "0.250", "0.125")),
])
def test_author_report_counts_only_speed_rows_of_the_day(spark, day, shown):
    cells = _cells(spark, {"batch_posts": {"u": _posts(2, 1205, 9, 0.25)},
                           "speed_posts": {"u": _posts(2, 1207, 4) | {"min_date": day, "max_date": day}}})
    names = spark.createDataFrame([("u", "Bob")], "user_id string, screen_name string")
    serving = read_serving(cells)
    report = V.weekly_post_report(V.stored_post_rows(serving, AS_OF), names)
    assert [tuple(r) for r in report.collect()] == [("u", "Bob", *shown)]
    left_out = [r.user_id for r in V.speed_rows_out_of_day(serving, AS_OF).collect()]
    assert left_out == ([] if day == AS_OF else ["u"])


def test_speed_rows_without_dates_are_out_of_day(spark):
    cells = _cells(spark, {"speed_posts": {"u": {"count_tweets": 1}, "v": {"min_date": AS_OF, "max_date": "computing"}}})
    rows = V.speed_rows_out_of_day(read_serving(cells), AS_OF).collect()
    assert {(r.user_id, r.pending) for r in rows} == {("u", False), ("v", True)}


def test_ticker_report_turns_the_speed_change_into_a_fraction(spark):
    cells = _cells(spark, {"batch_quotes": {"aaa": _quotes(2, 228, 130, 90, 237, 0.125, 4001)},
                           "speed_quotes": {"aaa": _quotes(1, 112, 141, 110, 140, 28, 2000)}})
    merged = V.merge_quote_layers(read_serving(cells))
    assert merged.first().sum_day_change == 0.375
    assert tuple(V.weekly_quote_report(merged).first()) == (
        "aaa", "0.125", "113.33", "125.67", "141.00", "90.00", "2,000")


def test_original_merge_keeps_keys_without_decodable_cells(spark):
    cells = _cells(spark, {"batch_posts": {"broken": {"count_tweets": b"\xff"}, "both": {"count_tweets": b"\xff"}},
                           "speed_posts": {"both": _posts(3, 4, 5)}})
    rows = {r.user_id: tuple(r[1:]) for r in V.merge_post_layers_compat(cells).collect()}
    assert rows == {"broken": (None,) * 4, "both": (3.0, 4.0, 5.0, None)}


def test_gaps_are_runs_of_market_days(spark):
    days = [dt.date(2025, 2, d) for d in (24, 25, 26, 27, 28)]
    bars = [("all", d) for d in days] + [("some", days[0]), ("some", days[0]), ("some", days[3]), ("old", dt.date(2020, 3, 2))]
    quotes = spark.createDataFrame([(t, d, 1.0, 1.0, 1.0, 1.0, 1, 1.0) for t, d in bars], QUOTE_MASTER)
    tickers = spark.createDataFrame([("all",), ("some",), ("some",), ("old",), ("none",)], "ticker string")
    gaps = sorted(tuple(r) for r in Q.quote_history_gaps(tickers, quotes, AS_OF).collect())
    assert gaps == [("none", days[0], days[4], 5), ("old", days[0], days[4], 5),
                    ("some", days[1], days[2], 2), ("some", days[4], days[4], 1)]


def test_latest_bars_take_one_scan_and_one_shuffle(spark, sf001):
    plan = Q.normalize_quotes(spark.read.parquet(f"{sf001}/quotes.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2
