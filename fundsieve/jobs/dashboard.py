"""Recompute the dashboard's metrics from its JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from fundsieve.functions.arithmetic import or_zero
from fundsieve.operators.alerts import alert_breakdowns, alert_kpis
from fundsieve.operators.risk import risk_score_breakdown
from fundsieve.plans.frames import combine_summaries, spread
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.json_files import (
    get_asset_records,
    parse_assets,
    rejected_assets,
)
from fundsieve.sources.outputs import publish_all
from fundsieve.sources.warehouse import Book
from fundsieve.vocabulary import CRITICAL


def refresh_dashboard(
    assets: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish queue metrics, risk scores and rejected assets, and return a one-row summary."""
    parsed_df = materialize(parse_assets(spread(assets, "asset_id")))
    tables = Book(*(get_asset_records(parsed_df, dataset) for dataset in Book._fields))
    published_dfs = publish_all(
        {
            "queue_figures": alert_kpis(tables.alerts, policy),
            "queue_counts": alert_breakdowns(tables.alerts),
            "risk_scores": risk_score_breakdown(tables, policy),
            "rejected_assets": rejected_assets(parsed_df),
        },
        folder,
    )
    dataset = when(isnotnull("record_no"), col("dataset"))
    return combine_summaries(
        parsed_df.agg(
            count_if(dataset == "customers").alias("customer_count"),
            count_if(dataset == "transactions").alias("txn_count"),
            count_if(dataset == "alerts").alias("total_alerts"),
            count_if("rejected").alias("rejected_assets"),
        ),
        published_dfs["queue_figures"].drop("total_alerts"),
        published_dfs["risk_scores"].agg(
            count_if(col("risk_tier") == CRITICAL).alias("critical_customers"),
            or_zero(F.sum("composite_risk_score"))
            .cast("decimal(18,1)")
            .alias("score_sum"),
        ),
    )
