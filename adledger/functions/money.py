"""Money and ratio arithmetic.

Amounts are carried as decimals between input and output so that per-row
rounding and sums are exact and do not depend on partition order; results are
returned as doubles. Ratios are computed on doubles and rounded half away from
zero with an explicit formula, because the built-in ``round`` on a double rounds
the shortest decimal rendering rather than the binary value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amounts in a feed's unit, with room for sub-cent inputs.
MONEY = T.DecimalType(24, 6)
# Exchange rates (USD per unit of a currency).
RATE = T.DecimalType(12, 6)

_ONE_MILLIONTH = Decimal("0.000001")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: Column | str) -> Column:
    """A double amount as an exact decimal (a double with cents is exact here)."""
    return _col(c).cast(MONEY)


def exact_quantity(c: Column | str) -> Column:
    """A double quantity (such as modelled conversions) as a decimal with six places.

    Summing these instead of the doubles makes a rounded total independent of
    the order in which partitions are added, so a sum that is exactly on a
    half-cent always rounds away from zero.
    """
    return _col(c).cast(MONEY)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal amount half away from zero and return it as a double.

    ``round`` on a decimal uses HALF_UP, which is half away from zero.
    """
    return F.round(_col(c), scale).cast(T.DoubleType())


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero to ``scale`` places.

    ``sign(x) * floor(|x| * 10^s + 0.5) / 10^s``; adding 0.0 turns a negative
    zero into zero. NULL stays NULL.
    """
    x = _col(c).cast(T.DoubleType())
    factor = float(10**scale)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(factor) + F.lit(0.5)) / F.lit(factor) + F.lit(0.0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL for a zero or NULL denominator, in any ANSI mode."""
    return F.try_divide(_col(numerator).cast(T.DoubleType()), _col(denominator).cast(T.DoubleType()))


def round_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """The ratio of two amounts, exactly rounded half away from zero to ``scale`` places.

    Both are taken in millionths, as whole numbers, so that 2.01 / 2 is a tie and
    gives 1.01. A zero or NULL denominator gives NULL.
    """
    whole = T.DecimalType(38, 0)
    n, d = ((F.abs(_col(c).cast(MONEY)) * 1_000_000).cast(T.DecimalType(24, 0)) for c in (numerator, denominator))
    twice, over = (n * (2 * 10**scale) + d).cast(whole), F.nullif((d * 2).cast(whole), F.lit(0).cast(whole))
    units = ((twice - twice % over) / over).cast(T.DoubleType())
    sign = F.signum(_col(numerator).cast(T.DoubleType())) * F.signum(_col(denominator).cast(T.DoubleType()))
    return sign * units / float(10**scale) + F.lit(0.0)


def micros_to_units(c: Column | str) -> Column:
    """Millionths of a unit as an exact decimal number of units."""
    return _col(c).cast(T.DecimalType(20, 0)) * F.lit(_ONE_MILLIONTH)
