"""The serving store: raw key/value cells in, one typed row per (store, key, horizon) out.

A raw cell is ``(store, row_key, cell, value)`` with binary parts; ``cell`` is ``family:qualifier``
where the family is the horizon (``all`` or ``weekly``) and the value is a number, a day or the
placeholder ``computing`` written as text. Cells that are not valid UTF-8 are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickerlens.schemas import POST_MEASURES, QUOTE_MEASURES, SPEED_POST_DATES

PENDING = "computing"
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
NUMERIC_QUALIFIERS = POST_MEASURES + QUOTE_MEASURES
DATE_QUALIFIERS = SPEED_POST_DATES


def number(text: Column) -> Column:
    """Decimal text to a double; empty, ``computing`` or other text gives NULL."""
    return F.when(text.rlike(NUMBER), text.cast("double"))


def cells_as_text(cells: DataFrame) -> DataFrame:
    """Cells with a valid UTF-8 key as text: store, key, horizon, qualifier, value.

    A cell whose name or value is not valid UTF-8 keeps its key only; all else is NULL.
    """
    as_text = cells.select("store", F.col("row_key").cast("string").alias("key"),
                           F.col("cell").cast("string").alias("cell"), F.col("value").cast("string").alias("value"))
    valid = F.is_valid_utf8("cell") & F.is_valid_utf8("value")
    named = as_text.filter(F.is_valid_utf8("key")).select(
        "store", "key", F.when(valid, F.col("cell")).alias("cell"), F.when(valid, F.col("value")).alias("value"))
    return named.select(
        "store", "key",
        F.substring_index("cell", ":", 1).alias("horizon"),
        F.when(F.instr("cell", ":") > 0, F.expr("substr(cell, instr(cell, ':') + 1)")).alias("qualifier"),
        "value")


def decoded_cells(cells: DataFrame) -> DataFrame:
    """Cells whose key, name and value are valid UTF-8, as text: store, key, horizon, qualifier, value."""
    return cells_as_text(cells).filter(F.col("value").isNotNull())


def read_serving(cells: DataFrame) -> DataFrame:
    """One typed row per (store, key, horizon) with at least one decodable cell.

    Known qualifiers become columns (dates for ``min_date``/``max_date``, doubles otherwise); unknown
    ones are ignored. ``pending`` is true when any cell of the row holds the placeholder. This is a
    conditional aggregation, so copies of a cell collapse and the plan has a single shuffle.
    """
    d = decoded_cells(cells)
    measures = [F.max(F.when(F.col("qualifier") == q, number(F.col("value")))).alias(q) for q in NUMERIC_QUALIFIERS]
    dates = [F.max(F.when(F.col("qualifier") == q, F.try_to_date(F.col("value"), "yyyy-MM-dd"))).alias(q)
             for q in DATE_QUALIFIERS]
    agg = d.groupBy("store", "key", "horizon").agg(
        F.bool_or(F.col("value") == PENDING).alias("pending"), *measures, *dates)
    return agg.select("store", "key", "horizon", "pending", *POST_MEASURES, *DATE_QUALIFIERS, *QUOTE_MEASURES)


def serving_rows(serving: DataFrame, store: str, horizon: str = "weekly") -> DataFrame:
    return serving.filter((F.col("store") == store) & (F.col("horizon") == horizon))


def rows_to_cells(rows: DataFrame, store: str, key_col: str, measures: list[str], horizon: str = "weekly") -> DataFrame:
    """Typed serving rows back to text cells; a NULL measure of a pending row becomes the placeholder."""
    pending = F.col("pending") if "pending" in rows.columns else F.lit(False)
    entries = [F.struct(F.lit(f"{horizon}:{m}").alias("cell"),
                        F.when(F.col(m).isNotNull(), F.col(m).cast("string"))
                        .when(pending, F.lit(PENDING)).alias("value")) for m in measures]
    exploded = rows.select(F.col(key_col).alias("key"), F.explode(F.array(*entries)).alias("e"))
    return exploded.filter(F.col("e.value").isNotNull()).select(
        F.lit(store).alias("store"), F.encode("key", "UTF-8").alias("row_key"),
        F.encode("e.cell", "UTF-8").alias("cell"), F.encode("e.value", "UTF-8").alias("value"))
