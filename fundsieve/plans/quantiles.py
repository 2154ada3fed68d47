"""Distributed quantiles of a decimal column, without a global sort or single-task aggregation.

Spark's ``percentile`` holds every distinct value of a group in a single task. This module uses two
scans instead. The first builds a histogram of narrow logarithmic bands to find the few bands that
contain a target rank. The second counts each distinct value in those bands only. Both aggregate
before shuffling, so shuffle size is bounded by the value range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    floor,
    greatest,
    least,
    log1p,
    percentile_approx,
    posexplode,
    signum,
)
from pyspark.sql.types import DecimalType

from fundsieve.plans.buckets import constant_array
from fundsieve.plans.joins import statistics_join
from fundsieve.schemas import BIGINT

QUANTILE = DecimalType(22, 6)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 2_500

# Each band is 0.4 percent wide, so fewer than 19,000 of them cover all of decimal(18,2).
_BANDS_PER_E_FOLD = 256


def approx_quantile_aggs(
    column: str, probabilities: Sequence[float | Fraction]
) -> list[Column]:
    """Return one approximate quantile aggregate per probability, all computed in a single scan."""
    estimates = percentile_approx(
        column, [float(p) for p in probabilities], _SKETCH_ACCURACY
    )
    # Clamp the estimates: the sketch stores doubles, so huge amounts can round past the true min or max.
    min_value = F.min(column)
    max_value = F.max(column)
    return [
        greatest(min_value, least(max_value, estimates[n]))
        for n in range(len(probabilities))
    ]


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    by: Sequence[str] = (),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null ``column`` values for each ``by`` group.

    Returns one row per group and probability, with ``slot`` (the probability's index),
    ``quantile``, ``rows_below`` (the number of values strictly below it) and ``value_count``.
    Groups with no non-null values are omitted.

    Callers that already scan the data can skip the first scan by passing ``bands``: a per-group
    histogram with the number of ``rows`` in each ``band`` from :func:`log_band_index`.
    """
    denominator = lcm(*(probability.denominator for probability in probabilities))
    numerators = constant_array(
        [int(probability * denominator) for probability in probabilities], BIGINT
    )
    rows = col("rows")
    rows_below = col("rows_below")
    last_rank = col("last_rank")

    def contains_target_rank(numerator: Column) -> Column:
        """Check whether a run of sorted values contains the floor or ceiling of the quantile's rank."""
        scaled_rank = numerator * last_rank
        return (scaled_rank > (rows_below - 1) * denominator) & (
            scaled_rank < (rows_below + rows) * denominator
        )

    values = df.filter(col(column).isNotNull()).select(
        *by, col(column).alias("value"), log_band_index(column).alias("band")
    )
    if bands is None:
        bands = values.groupBy(*by, "band").agg(count("*").alias("rows"))
    group_window = Window.partitionBy(*by)
    target_bands = (
        bands.withColumns(
            {
                "rows_below": F.sum(rows).over(group_window.orderBy("band")) - rows,
                "last_rank": F.sum(rows).over(group_window) - 1,
            }
        )
        .filter(exists(numerators, contains_target_rank))
        .drop("rows")
    )
    if by:
        candidates = statistics_join(values, target_bands, [*by, "band"])
    else:
        # Safe to broadcast: without groups there are at most two target bands per probability.
        candidates = values.join(broadcast(target_bands), "band")

    band_window = Window.partitionBy(*by, "band").orderBy("value")
    bounding_values = (
        candidates.groupBy(*by, "band", "rows_below", "last_rank", "value")
        .agg(count("*").alias("rows"))
        .withColumn("rows_below", rows_below + F.sum(rows).over(band_window) - rows)
        .select("*", posexplode(numerators).alias("slot", "step"))
        .filter(contains_target_rank(col("step")))
    )
    lower, upper = F.min("value"), F.max("value")
    rank_remainder = F.max(col("step") * last_rank % denominator).cast("int")
    return bounding_values.groupBy(*by, "slot").agg(
        (lower + (upper - lower) * rank_remainder / denominator)
        .cast(QUANTILE)
        .alias("quantile"),
        F.max(rows_below).alias("rows_below"),
        F.max(last_rank + 1).alias("value_count"),
    )


def log_band_index(column: str) -> Column:
    """Return the index of the logarithmic band that contains each value."""
    value = col(column).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_E_FOLD)
