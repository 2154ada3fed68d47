"""Build the monitoring report: six analyses of the base tables and their summary metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundsieve import catalog
from fundsieve.functions.text import map_lookup
from fundsieve.jobs.export import export_csv, build_export_datasets
from fundsieve.operators import activity
from fundsieve.operators.alerts import alert_breakdowns, alert_kpis
from fundsieve.operators.quality import quality_summary
from fundsieve.operators.risk import filter_risk_scores, top_critical_customers
from fundsieve.operators.structuring import top_structuring
from fundsieve.operators.velocity import top_velocity, velocity_analysis
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import row_count, stack
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL
from fundsieve.sources.outputs import publish_all
from fundsieve.sources.warehouse import Book
from fundsieve.vocabulary import CRITICAL

LANGUAGES = ("en", "fr")

# Maps each report section's (English, French) headings to its metrics.
_SECTIONS = {
    ("Scope", "Portée"): ("customers", "transactions"),
    ("Structuring", "Fractionnement"): ("structuring_customers",),
    ("Transaction bursts", "Rafales d'opérations"): ("velocity_customers",),
    ("Customer risk", "Risque client"): ("critical_customers",),
    ("Counterparty countries", "Pays des contreparties"): ("countries",),
    ("Alert queue", "File des alertes"): (
        "total_alerts",
        "escalation_rate_pct",
        "avg_alert_amount_cad",
        "high_value_alerts",
    ),
    ("Data quality", "Qualité des données"): (
        "total_issues",
        "high_severity",
        "data_quality_score",
    ),
}


def build_report_analyses(
    base_tables: Book, as_of: date, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build all report analyses. Transactions are scanned twice: for totals and for velocity."""
    return _build_aggregate_analyses(
        base_tables, as_of, policy
    ) | _build_base_table_analyses(base_tables, policy)


def build_report_summary(
    base_tables: Book,
    analyses: Mapping[str, DataFrame],
    language: str = "en",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the summary metrics as rows of ``metric``, ``section_label`` and ``value``."""
    summaries = [
        row_count(base_tables.customers, "customers"),
        row_count(base_tables.transactions, "transactions"),
        row_count(analyses["structuring"], "structuring_customers"),
        row_count(analyses["velocity"], "velocity_customers"),
        row_count(analyses["critical_customers"], "critical_customers"),
        row_count(analyses["jurisdiction_exposure"], "countries"),
        alert_kpis(base_tables.alerts, policy),
        quality_summary(analyses["quality_issues"]),
    ]
    return stack(
        *(summary.unpivot([], None, "metric", "value") for summary in summaries)
    ).select(
        "metric",
        map_lookup(col("metric"), _get_section_headings(language)).alias(
            "section_label"
        ),
        col("value").cast(MONEY_TOTAL),
    )


def run_report(
    base_tables: Book,
    folder: str,
    as_of: date,
    run_at: datetime,
    language: str = "en",
    with_sql: bool = False,
    with_export: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the report to ``folder`` and return the published summary metrics.

    Each analysis is computed once and reused for the top-N lists and summary metrics.
    ``with_sql`` adds previews of the SQL catalogue, and ``with_export`` adds the CSV export.
    """
    _validate_language(language)
    aggregate_analyses, base_table_analyses = run_together(
        base_tables.transactions.sparkSession,
        lambda: publish_all(
            _build_aggregate_analyses(base_tables, as_of, policy), folder
        ),
        lambda: publish_all(_build_base_table_analyses(base_tables, policy), folder),
    )
    analyses = aggregate_analyses | base_table_analyses
    summary = build_report_summary(base_tables, analyses, language, policy)
    outputs = {
        "top_structuring": top_structuring(analyses["structuring"]),
        "top_velocity": top_velocity(analyses["velocity"]),
        "top_critical_customers": top_critical_customers(
            analyses["critical_customers"]
        ),
        "headline_figures": summary.withColumn("run_at", lit(run_at)),
    }
    if with_sql:
        outputs["sql_previews"] = catalog.build_overview(base_tables, policy=policy)
    published = publish_all(outputs, folder)
    if with_export:
        export_csv(build_export_datasets(base_tables, policy), f"{folder}/export")
    return published["headline_figures"]


def _build_aggregate_analyses(
    base_tables: Book, as_of: date, policy: Policy
) -> dict[str, DataFrame]:
    """Build the analyses that share one materialized table of activity totals."""
    totals = materialize(
        activity.activity_totals(base_tables.transactions, as_of, policy)
    )
    return {
        "structuring": activity.structuring(totals, policy),
        "critical_customers": filter_risk_scores(
            activity.risk_scores(totals, base_tables), CRITICAL
        ),
        "jurisdiction_exposure": activity.jurisdiction_exposure(totals, policy),
        "quality_issues": activity.quality_issues(totals, base_tables.customers, as_of),
    }


def _build_base_table_analyses(
    base_tables: Book, policy: Policy
) -> dict[str, DataFrame]:
    """Build the analyses that read the base tables directly and need not wait for the totals."""
    return {
        "velocity": velocity_analysis(base_tables.transactions, policy),
        "alert_counts": alert_breakdowns(base_tables.alerts),
    }


def _validate_language(language: str) -> None:
    if language not in LANGUAGES:
        raise ValueError(
            f"the report is written in {' or '.join(LANGUAGES)}, not {language!r}"
        )


def _get_section_headings(language: str) -> dict[str, str]:
    _validate_language(language)
    language_index = LANGUAGES.index(language)
    return {
        metric: headings[language_index]
        for headings, metrics in _SECTIONS.items()
        for metric in metrics
    }
