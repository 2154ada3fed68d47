"""Machine learning queries for scoring and clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundsieve.functions.dates import half_year_periods
from fundsieve.jobs import learning
from fundsieve.jobs.boosted_screening import score_feed, train_screening_model
from fundsieve.models import risk_weights
from fundsieve.plans.frames import stack
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import SCORE_FROM, YEAR, resolve_output_folder
from fundsieve.sources.warehouse import Warehouse


def escalation_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on past alerts and predict the escalation probability of newer ones for triage."""
    tables = Warehouse(spark, data_dir).book
    folder = resolve_output_folder(spark, out_dir)
    return learning.score_alerts(tables, score_from, folder, policy)


def transaction_anomaly_scorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train on confirmed escalations and score every newer transaction."""
    tables = Warehouse(spark, data_dir).book
    folder = resolve_output_folder(spark, out_dir)
    return learning.score_transactions(tables, score_from, folder, policy)


def boosted_screening_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = SCORE_FROM,
    with_training: bool = True,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train boosted trees on escalations, evaluate on a later holdout set and score the feed.

    If ``with_training`` is false, the feed is scored with the model saved in ``out_dir``.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    scores_by_origin = {}
    if with_training:
        scores_by_origin["holdout"] = train_screening_model(
            warehouse.book, score_from, folder, policy=policy
        )
    scores_by_origin["feed"] = score_feed(
        warehouse.feed, warehouse.customers, folder, policy
    )
    scored_df = stack(
        *(
            df.withColumn("origin", lit(origin))
            for origin, df in scores_by_origin.items()
        )
    )
    return scored_df.select("origin", "transaction_id", "probability")


def risk_weight_fit(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fit risk weights on the year's first-half score components and second-half escalations."""
    return risk_weights.risk_weight_fit(
        Warehouse(spark, data_dir).book, *half_year_periods(year), policy
    )


def customer_peer_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    groups: int = 8,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster customers by behaviour and measure how far each deviates from their peer group."""
    transactions_df = Warehouse(spark, data_dir).transactions
    return learning.cluster_peer_groups(
        transactions_df, resolve_output_folder(spark, out_dir), groups, policy
    )
