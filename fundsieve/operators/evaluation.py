"""Ranking metrics for evaluating a score against outcomes.

Both metrics take rows with a score and counts of ``positives`` and ``negatives``, and aggregate
them per distinct score. The score must be rounded to keep its cardinality bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, try_divide


def area_under_curve(
    outcomes: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC ``auc``: the probability that a positive outscores a negative; ties count as half."""
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy(score_col))
        - negatives / 2
    )
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        _aggregate_by_score(outcomes, score_col, by)
        .withColumn("wins", positives * negatives_below)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            try_divide(F.sum("wins"), pair_count).alias("auc"),
        )
    )


def precision_at(outcomes: DataFrame, score_col: str, k: int) -> DataFrame:
    """Compute ``precision``: the fraction of positives in the top ``k`` by score, prorating ties."""
    group_size = col("positives") + col("negatives")
    count_above = F.sum(group_size).over(Window.orderBy(desc(score_col))) - group_size
    return (
        _aggregate_by_score(outcomes, score_col, ())
        .withColumn("taken", greatest(least(k - count_above, group_size), lit(0)))
        .agg(
            try_divide(
                F.sum(col("taken") / group_size * col("positives")), F.sum("taken")
            ).alias("precision")
        )
    )


def _aggregate_by_score(
    outcomes: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    return outcomes.groupBy(*by, score_col).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
