"""Query presets for the 2024 year-end review.

Each function runs the query of the same name with the review's fixed filters or run date,
so its results are reproducible regardless of when it runs.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundsieve.plans.frames import stack
from fundsieve.queries import alerts, quality, reports, risk, screens
from fundsieve.queries.defaults import YEAR
from fundsieve.vocabulary import CRITICAL, STRUCTURING, UNDER_REVIEW, WIRE_TRANSFER

AS_OF = date(YEAR + 1, 1, 1)
LARGE_AMOUNT = Decimal(5_000)


def aml_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the monitoring report as of the year-end snapshot date."""
    return reports.aml_report_run(spark, data_dir, out_dir, as_of=AS_OF)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's summary metrics as of the snapshot date."""
    return reports.report_summary(spark, data_dir, as_of=AS_OF)


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues in the stored tables as of the snapshot date."""
    return quality.quality_issues(spark, data_dir, AS_OF)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality score as of the snapshot date."""
    return quality.quality_summary(spark, data_dir, AS_OF)


def open_alert_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ages of open alerts as of the snapshot date."""
    return alerts.open_alert_ages(spark, data_dir, AS_OF)


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large flagged wire transfers of Critical-tier customers from April to September."""
    return screens.filter_transactions(
        spark,
        data_dir,
        flagged_only=True,
        min_amount=LARGE_AMOUNT,
        transaction_type=WIRE_TRANSFER,
        date_from=date(YEAR, 4, 1),
        date_to=date(YEAR, 9, 30),
        risk_tier=CRITICAL,
    )


def filter_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Critical-tier commercial customers with a score of 80 or more."""
    return risk.filter_risk_scores(spark, data_dir, CRITICAL, "Commercial", Decimal(80))


def page_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the open structuring alerts."""
    return screens.page_alerts(spark, data_dir, UNDER_REVIEW, STRUCTURING)


def transaction_page_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the first pages of all transactions and large flagged ones, tagged by ``call_name``."""
    presets = {
        "default": {},
        "flagged": {"flagged_only": True, "min_amount": LARGE_AMOUNT},
    }
    page_dfs = (
        screens.transaction_page_reply(spark, data_dir, **filters).select(
            lit(name).alias("call_name"), "*"
        )
        for name, filters in presets.items()
    )
    return stack(*page_dfs)
