"""Build the statistical report: outliers, trends, risk tiers and the structuring zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fundsieve.operators.amounts import (
    amount_histogram,
    cash_amount_bands,
    structuring_zone_count,
)
from fundsieve.operators.outliers import amount_anomalies, anomaly_rule_overlap
from fundsieve.operators.risk import compute_risk_tier_share
from fundsieve.operators.trends import summarize_monthly_flags, compute_monthly_totals
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import combine_summaries
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import CUSTOMERS, RISK_SCORES, TRANSACTIONS
from fundsieve.sources.csv_files import read_csv_typed
from fundsieve.sources.outputs import publish, publish_all
from fundsieve.vocabulary import RISK_TIERS

# Schemas of the exported datasets that the report reads.
INPUT_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "customer_risk_scores": RISK_SCORES,
}


def compute_summary_statistics(
    transactions: DataFrame, scores: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the report's summary statistics as a single row."""
    tier = col("risk_tier")
    return combine_summaries(
        anomaly_rule_overlap(amount_anomalies(transactions, policy)),
        summarize_monthly_flags(compute_monthly_totals(transactions)),
        scores.agg(
            *(
                count_if(tier == name).alias(f"{name.lower()}_customers")
                for name in RISK_TIERS
            ),
            count_if(tier.isNull()).alias("unscored_customers"),
        ),
        structuring_zone_count(cash_amount_bands(transactions)),
    )


def build_chart_data(
    transactions: DataFrame, scores: DataFrame
) -> dict[str, DataFrame]:
    """Build the datasets for the report's four charts."""
    return {
        "amount_histogram": amount_histogram(transactions),
        "monthly_volume": compute_monthly_totals(transactions),
        "tier_share": compute_risk_tier_share(scores),
        "cash_bands": cash_amount_bands(transactions),
    }


def run_statistics(
    spark: SparkSession,
    export_folder: str,
    folder: str,
    with_charts: bool = True,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarise the CSV export, publish the summary and the chart data, and return the summary."""
    datasets = {
        name: read_csv_typed(spark, export_folder, name, schema)
        for name, schema in INPUT_SCHEMAS.items()
    }
    # The analyses scan the transactions repeatedly, so materialize them to parse the CSV only once.
    required_cols = ("transaction_date", "transaction_type", "amount_cad", "is_flagged")
    transactions = materialize(datasets["transactions"].select(*required_cols))
    scores = datasets["customer_risk_scores"]

    def publish_summary() -> DataFrame:
        return publish(
            compute_summary_statistics(transactions, scores, policy),
            f"{folder}/summary",
        )

    def publish_chart_data() -> dict[str, DataFrame]:
        return publish_all(build_chart_data(transactions, scores), f"{folder}/charts")

    return (
        run_together(spark, publish_summary, publish_chart_data)[0]
        if with_charts
        else publish_summary()
    )
