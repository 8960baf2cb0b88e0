"""Exact money arithmetic on decimal columns.

Sums stay in decimal so that a total never depends on how rows were partitioned. Ratios
are rounded half away from zero on whole numbers of units (``decimal(38,0)``): Spark's
decimal ``/`` rounds to six places, and rounding twice can move a half-cent result, so the
quotient is taken of whole multiples only.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(14,4)"
REVENUE_TYPE = "decimal(24,4)"
MEAN_PRICE_TYPE = "decimal(18,8)"

# Money and counts are held with at most this many decimal places inside ratio arithmetic.
UNIT_SCALE = 4


def _lit_int(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal column half away from zero and type it ``decimal(38, places)``."""
    return F.round(col, places).cast(f"decimal(38,{places})")


def to_units(col: Column, scale: int = UNIT_SCALE) -> Column:
    """Exact number of ``10**-scale`` units in a decimal or integer column, as ``decimal(38,0)``."""
    return (col.cast(f"decimal(38,{scale})") * _lit_int(10**scale)).cast("decimal(38,0)")


def _floor_div(x: Column, y: Column) -> Column:
    """``floor(x / y)`` for whole, non-negative ``x`` and positive ``y``.

    With the remainder taken off first, decimal division has nothing to round. Spark's integral
    ``div`` would return a long, which wraps silently above 9.2e18.
    """
    return ((x - x % y) / y).cast("decimal(38,0)")


def rounded_quotient(num_units: Column, den_units: Column, shift: int = 0) -> Column:
    """``num_units * 10**shift / den_units`` rounded half away from zero to a whole number.

    Inputs are whole numbers (``decimal(38,0)``); NULL when the denominator is 0 or NULL.
    """
    if shift < 0:
        den_units = den_units * _lit_int(10**-shift)
        shift = 0
    a = F.abs(num_units) * _lit_int(2 * 10**shift) + F.abs(den_units)
    b = F.abs(den_units) * _lit_int(2)
    q = _floor_div(a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))
    negative = (num_units < 0) != (den_units < 0)
    return F.when(den_units != 0, F.when(negative, -q).otherwise(q).cast("decimal(38,0)"))


def from_units(units: Column, places: int) -> Column:
    """Turn a whole number of ``10**-places`` units into ``decimal(38, places)``."""
    return (units.cast(f"decimal(38,{places})") / _lit_int(10**places)).cast(f"decimal(38,{places})")


def ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0 or NULL.

    Either side may be an integer or a decimal with at most four places.
    """
    return from_units(rounded_quotient(to_units(num), to_units(den), places), places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return from_units(rounded_quotient(to_units(part), to_units(whole), places + 2), places)


def mean_of_ratios(ratio_units_sum: Column, count: Column, units_places: int, places: int = 2) -> Column:
    """Mean of per-row ratios that were summed as whole ``10**-units_places`` units."""
    shift = places - units_places
    return from_units(rounded_quotient(ratio_units_sum, count.cast("decimal(38,0)"), shift), places)
