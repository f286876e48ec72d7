"""Publishing batch results into the serving store that the stored reports read.

The published cells of both batch stores form one snapshot. Readers take the newest complete one in place of the
batch cells of the ``serving_cells`` table, so they see the old week or the new one, and keys without a row this
week are gone. Cells of the speed stores stay where they are and are not copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickerlens.operators import serving as V
from tickerlens.plans import jobs
from tickerlens.schemas import POST_MEASURES, QUOTE_MEASURES
from tickerlens.session import new_run_folder
from tickerlens.sources.serving import read_serving, rows_to_cells
from tickerlens.sources.tables import KeyedTable, materialize_view, read_table

BATCH_STORES = ["batch_posts", "batch_quotes"]


def batch_cells(authors: DataFrame, tickers: DataFrame) -> DataFrame:
    """The cells of the weekly rows of ``authors`` and ``tickers``: one for each finite measure of a row with a key."""
    def finite(measure: str) -> Column:
        value = F.col(measure)
        # The absolute value of NaN, which counts as larger than all numbers, fails this too.
        return F.when(F.abs(value) < F.lit(float("inf")), value).alias(measure)

    rows = [(authors, "batch_posts", "user_id", POST_MEASURES), (tickers, "batch_quotes", "ticker", QUOTE_MEASURES)]
    posts, quotes = [rows_to_cells(df.where(F.col(key).isNotNull()).select(key, *map(finite, measures)), store, key, measures)
                     for df, store, key, measures in rows]
    return posts.unionByName(quotes)


def current_cells(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """All serving cells, those of the batch stores as last published to ``store`` if anything was."""
    cells = read_table(spark, tables_dir, "serving_cells")
    published = KeyedTable(spark, store) if store else None
    if published is None or not published.committed_versions():
        return cells
    return cells.where(~F.col("store").isin(BATCH_STORES)).unionByName(published.latest(cells.schema))


def publish_serving_cells(spark: SparkSession, tables_dir: str, as_of: str | dt.date = jobs.DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """Publish the week's rows of authors and tickers to ``store``; returns the typed rows of the whole serving store.

    ``stored_post_report`` and ``stored_quote_report`` show them once they are given the same ``store``.
    """
    store = store or new_run_folder(spark, "serving_cells")
    cells = batch_cells(jobs.publish_post_serving(spark, tables_dir, as_of), jobs.publish_quote_serving(spark, tables_dir, as_of))
    materialize_view(cells, store)
    return read_serving(current_cells(spark, tables_dir, store))


def stored_post_report(spark: SparkSession, tables_dir: str, as_of: str | dt.date = jobs.DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """The weekly author dashboard from the stored batch and speed rows; the masters are not read."""
    merged = V.stored_post_rows(read_serving(current_cells(spark, tables_dir, store)), as_of)
    return V.weekly_post_report(merged, read_table(spark, tables_dir, "user_directory"))


def stored_quote_report(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The weekly ticker dashboard from the stored batch and speed rows; the masters are not read."""
    return V.weekly_quote_report(V.merge_quote_layers(read_serving(current_cells(spark, tables_dir, store))))
