"""Display formatting for the weekly reports.

``format_number`` rounds half to even on the exact binary value of a double, as a Python ``format``
call does, so it is used both for rounding (then cast back) and for display.
"""

from pyspark.sql import Column, functions as F

MISSING = "N/A"


def _decimals(x: Column, places: int) -> Column:
    """``x`` with ``places`` decimals and no separators.

    ``format_number`` takes half a unit of the last place for a tie and shows 0, but as a double it lies just above one.
    """
    half = F.lit(0.5 * 10.0**-places) if places else F.lit(None).cast("double")
    unit = F.lit(f"{10.0**-places:.{places}f}")
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(x == half, unit).when(x == -half, F.concat(F.lit("-"), unit)).otherwise(text)


def round_half_even(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, half to even on the binary value."""
    return _decimals(x, places).cast("double")


def fixed(x: Column, places: int) -> Column:
    """Exactly ``places`` decimals, no thousands separators; NULL shows ``N/A``."""
    return F.coalesce(_decimals(x, places), F.lit(MISSING))


def whole_with_commas(x: Column) -> Column:
    """Truncated toward zero to an integer, with comma thousands separators; NULL shows ``N/A``."""
    return F.coalesce(F.format_number(x.cast("double").cast("long"), 0), F.lit(MISSING))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
