"""Exact decimal arithmetic that keeps results independent of partitioning."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from fundsieve.schemas import MONEY


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` decimal places (at most five).

    Returns null if the denominator is zero. Spark already rounds decimal division, and double
    rounding can change the last digit. To avoid this, the numerator is truncated so that the
    quotient is exact at ``scale + 1`` decimal places.
    """
    step = denominator * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(try_divide(numerator - try_mod(numerator, step), denominator), scale)


def percent(part: Column, total: Column, scale: int = 1) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``, or null if ``total`` is zero."""
    return rounded_ratio(part * 100, total, scale).cast(DecimalType(3 + scale, scale))


def mean_amount(column: str = "amount_cad") -> Column:
    """Return an aggregate expression for the mean of non-null amounts, rounded to the cent."""
    return rounded_ratio(F.sum(column), count(column), 2).cast(MONEY)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def ceil_to_cent(threshold: Decimal) -> Decimal:
    """Round up to a whole cent, preserving ``amount < threshold`` for whole-cent amounts."""
    return threshold.quantize(Decimal("0.01"), ROUND_CEILING)
