"""Backtest the risk score's manually assigned weights against later escalations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit, map_concat

from fundsieve.functions.arithmetic import null_to_false
from fundsieve.functions.dates import Period
from fundsieve.models.logistic import fit_logistic
from fundsieve.operators.risk import SCORE_COMPONENTS, customer_risk_scores
from fundsieve.operators.risk_history import filter_by_period
from fundsieve.operators.tuning import summarize_alert_history
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.warehouse import Book

_POINTS_PER_UNIT = 10


def risk_weight_fit(
    tables: Book,
    observation_period: Period,
    outcome_period: Period,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the change in log-odds of a later escalation per ten points of each score component.

    If the points are well calibrated, the five weights are roughly equal. The result is empty
    unless some, but not all, rated customers were escalated in ``outcome_period``.
    """
    outcomes = summarize_alert_history(filter_by_period(tables, outcome_period).alerts)
    examples = (
        customer_risk_scores(filter_by_period(tables, observation_period), policy)
        .filter(isnotnull("score_base"))
        .withColumns({name: col(name) / _POINTS_PER_UNIT for name in SCORE_COMPONENTS})
        .select("customer_id", *SCORE_COMPONENTS)
        .join(outcomes, "customer_id", "left")
        .withColumn("label", null_to_false(col("escalations") > 0))
    )
    model = fit_logistic(examples, SCORE_COMPONENTS, tolerance=1e-12, decimals=8)
    terms = map_concat(create_map(lit("intercept"), "intercept"), "weights")
    return (
        model.to_frame(examples.sparkSession)
        .filter(lit(model.saw_both_labels))
        .select(explode(terms).alias("term", "weight"), "examples", "positives")
    )
