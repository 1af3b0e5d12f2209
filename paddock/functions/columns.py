"""Scalar column functions used across the jobs.

All of these build native Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw files mark a missing value with the two characters backslash and N.
SENTINEL = "\\N"

# Plain decimal text: optional sign, digits with an optional fraction, or a
# leading-dot fraction.  Exponents, NaN, infinity and padded text do not count.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """Null where the cell is exactly the sentinel; other text is kept as is."""
    return F.nullif(_col(c), F.lit(sentinel))


def is_decimal_text(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_TEXT)


def text_to_long(c: str | Column) -> Column:
    """Parse numeric text to bigint, truncating a fraction toward zero.

    Null, the sentinel and anything that is not plain decimal text become null;
    so do values outside the bigint range.
    """
    col = _col(c)
    return F.when(is_decimal_text(col), col.try_cast("decimal(38,10)").try_cast("long"))


def text_to_double(c: str | Column) -> Column:
    """Parse numeric text to double; missing or malformed text becomes null."""
    col = _col(c)
    return F.when(is_decimal_text(col), col.try_cast("double"))


def truncate_to_long(c: str | Column) -> Column:
    """Truncate a number toward zero (what an integer cast of a float does)."""
    return _col(c).try_cast("long")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale by 10**digits in binary floating point, round half to even, scale back.

    This is the arithmetic of array rounding in common numeric libraries: 0.5015
    to three decimals gives 0.501 because 501.5 is not exactly representable.
    """
    factor = float(10 ** digits)
    return F.bround(_col(c).cast("double") * F.lit(factor), 0) / F.lit(factor)


def second_place_label(position_order: str | Column = "positionOrder") -> Column:
    """2 for a second place, otherwise 0 (as an int)."""
    return F.when(_col(position_order) == 2, F.lit(2)).otherwise(F.lit(0)).cast("int")


def binary_label(label: str | Column) -> Column:
    """Recode the {0, 2} label to {0, 1}."""
    return F.when(_col(label) == 0, F.lit(0)).otherwise(F.lit(1)).cast("int")


def year_minus_birth_year(year: str | Column, dob: str | Column) -> Column:
    """Age as race year minus birth year, ignoring month and day."""
    return (_col(year) - F.year(_col(dob))).cast("long")
