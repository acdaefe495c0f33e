"""Numeric helpers shared by every report.

Published money and latency figures are rounded half away from zero.  A computed
double often lands a few units in the last place beside a decimal tie (an
interpolated 238.075 may come out as 238.07499999999999), and which side it lands
on depends on the order of floating-point operations.  To make the result depend
on the value rather than on that noise, the double is first fixed to 9 decimals
as a DECIMAL(18, 9), which stays a compact 64-bit decimal inside generated code,
and then rounded half away from zero.  Magnitudes beyond that decimal's range are
rounded directly.  Neither path yields a negative zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values whose magnitude is below this bound take the fixed-decimal path.
_FIXED_LIMIT = 1e8


def half_away(col: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.round(c.cast("decimal(18,9)"), places).cast("double")
    return F.when(F.abs(c) < F.lit(_FIXED_LIMIT), fixed).otherwise(F.round(c, places))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing under ANSI mode."""
    return F.try_divide(num, den)
