"""Quote views: latest version of each daily bar and mergeable per-ticker statistics.

A bar's version is ``received``. Per (ticker, trading_day) every row with the greatest ``received``
survives, ties included. The rank filter is applied once before the shuffle, so each task sends only
the newest rows that it has of a bar, and the master is read once. Statistics are kept as sums,
extremes and a count, never averages, so weeks and layers merge by addition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerlens.functions.dates import as_date, five_years_back, trailing_week
from tickerlens.sources.tables import newest_rows

BAR_KEY = ["ticker", "trading_day"]


def day_change(open_col: str = "day_open", close_col: str = "day_close"):
    """Intraday return ``(close - open) / open``; NULL when open is 0 or either price is NULL."""
    return F.try_divide(F.col(close_col) - F.col(open_col), F.when(F.col(open_col) != 0, F.col(open_col)))


def quote_daily_returns(quotes: DataFrame) -> DataFrame:
    """Every bar with its intraday return."""
    return quotes.withColumn("day_change", day_change())


def usable_bars(quotes: DataFrame) -> DataFrame:
    """Bars with a ticker, a day and a version."""
    return quotes.filter(F.col("ticker").isNotNull() & F.col("trading_day").isNotNull()
                         & F.col("received").isNotNull())


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """The latest version(s) of each (ticker, trading_day), with ``day_change``; ties all survive."""
    latest = newest_rows(usable_bars(quotes), BAR_KEY, "received")
    return latest.select("ticker", "trading_day", "received", "day_open", "day_high", "day_low", "day_close",
                         day_change().alias("day_change"), "day_volume")


def quote_statistics(norm_quotes: DataFrame, *by: Column) -> DataFrame:
    """Mergeable statistics per ticker (and ``by``): count of bars, sums of open/close/change/volume, extremes."""
    return (norm_quotes.groupBy(*by, "ticker")
            .agg(F.count(F.lit(1)).alias("count_trading_days"),
                 F.sum("day_open").alias("sum_day_open"),
                 F.max("day_high").alias("max_day_high"),
                 F.min("day_low").alias("min_day_low"),
                 F.sum("day_close").alias("sum_day_close"),
                 F.sum("day_change").alias("sum_day_change"),
                 F.sum("day_volume").alias("sum_day_volume")))


def quotes_alltime(quotes: DataFrame) -> DataFrame:
    return quote_statistics(normalize_quotes(quotes))


def quotes_weekly(quotes: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Statistics over the trailing week. The day is part of the version key, so the week filter
    runs before the versions are ranked and prunes the scan."""
    return quote_statistics(normalize_quotes(quotes.filter(trailing_week("trading_day", as_of))))


def quotes_history_range(quotes: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bars from ``as_of`` minus 60 calendar months to ``as_of``, both inclusive."""
    end = F.lit(as_date(as_of))
    return quotes.filter(F.col("trading_day").between(five_years_back(end), end))


def distinct_quote_tickers(quotes: DataFrame) -> DataFrame:
    """Tickers with at least one usable bar (non-null ticker, day and version)."""
    return usable_bars(quotes).select("ticker").distinct()


def quote_history_gaps(tickers: DataFrame, quotes: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The runs of market days that each of ``tickers`` lacks in the five years up to ``as_of``.

    A market day is one on which any ticker has a usable bar. Market days are numbered, and wherever
    two neighbouring bars of a ticker are more than one number apart, the days between them are a gap.
    The days just outside the five years count as present for every ticker, which bounds the outer gaps.
    """
    bars = usable_bars(quotes_history_range(quotes, as_of)).select("ticker", "trading_day")
    tracked = tickers.select("ticker").distinct()
    end = F.lit(as_date(as_of))
    outside = F.array(F.date_sub(five_years_back(end), 1), F.date_add(end, 1))
    present = bars.join(tracked, "ticker", "left_semi").distinct().unionByName(
        tracked.select("ticker", F.explode(outside).alias("trading_day")))
    # One row per day of five years at most, so a window over all of them is small.
    days = (bars.select("trading_day").unionByName(present.select("trading_day")).distinct()
            .withColumn("day_no", F.row_number().over(Window.orderBy("trading_day"))))
    before = F.lag("day_no").over(Window.partitionBy("ticker").orderBy("day_no"))
    gaps = (present.join(days, "trading_day").withColumn("before", before)
            .filter(F.col("day_no") - F.col("before") > 1)
            .select("ticker", (F.col("before") + 1).alias("from_no"), (F.col("day_no") - 1).alias("to_no")))
    first_day = days.select(F.col("day_no").alias("from_no"), F.col("trading_day").alias("first_day"))
    last_day = days.select(F.col("day_no").alias("to_no"), F.col("trading_day").alias("last_day"))
    return gaps.join(first_day, "from_no").join(last_day, "to_no").select(
        "ticker", "first_day", "last_day", (F.col("to_no") - F.col("from_no") + 1).cast("long").alias("missing_days"))
