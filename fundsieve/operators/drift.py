"""Compare batches with a baseline to produce drift alerts and a health status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    inline_outer,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from fundsieve.functions.arithmetic import rounded_ratio
from fundsieve.operators import stability
from fundsieve.operators.baseline import NO_BASELINE, RATIOS, Baseline, metric_totals
from fundsieve.operators.quality import compute_batch_metrics, with_checks
from fundsieve.policy import DEFAULT_POLICY, Number, Policy
from fundsieve.schemas import BIGINT, MONEY_TOTAL, TEXT, TIMESTAMP, record

_VALUE_TYPE = DecimalType(20, 4)
_PCT_CHANGE_TYPE = DecimalType(28, 1)
_THRESHOLD_TYPE = DecimalType(7, 4)

DRIFT_ALERT_SCHEMA = record(
    metric=TEXT,
    severity=TEXT,
    baseline_value=_VALUE_TYPE,
    current_value=_VALUE_TYPE,
    pct_change=_PCT_CHANGE_TYPE,
    message=TEXT,
)

# Metric display names and templates for the two kinds of alert message.
_METRIC_LABELS = {
    "flag_rate": "Alert flag rate",
    "structuring_rate": "Structuring detection rate",
    "amount_mean": "Mean transaction amount",
    "hrc_rate": "High-risk jurisdiction rate",
}
_METRIC_MESSAGE = "%s changed by %s%% (threshold: %s%%). Baseline: %s → Current: %s."
_PSI_MESSAGE = "Amounts no longer follow the baseline: PSI is %s (threshold: %s)."


def metric_drift_alerts(
    batches: DataFrame, baseline: Baseline, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert per batch and metric that deviates from the baseline by at least its threshold.

    Deviations above twice the threshold are critical. Metrics are compared as exact fractions, so a
    change equal to the threshold always alerts. A metric whose baseline is not positive is skipped.
    """
    totals = batches.groupBy("batch_id").agg(*metric_totals())
    return drift_alerts(
        totals.withColumn("drift_alerts", _metric_alerts(baseline, policy))
    )


def distribution_drift_alerts(
    psi: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert for each batch whose ``psi`` shows drift, with the PSI as ``current_value``."""
    return drift_alerts(psi.withColumn("drift_alerts", _psi_alerts(policy)))


def detect_drift(
    batches: DataFrame, baseline: Baseline, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return both amount distribution and metric drift alerts for each batch."""
    batch_metrics = batches.groupBy("batch_id").agg(*drift_aggregates(baseline))
    return drift_alerts(_with_drift_alerts(batch_metrics, baseline, policy))


def batch_reports(
    batches: DataFrame,
    baseline: Baseline | None,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one report per batch with its ``checks``, ``drift_alerts`` and health status.

    A batch is healthy if it passes every check and has no critical alert. Without a baseline it
    has neither a ``psi`` nor alerts.
    """
    baseline = baseline or NO_BASELINE
    return build_reports_from_metrics(
        compute_batch_metrics(batches, *drift_aggregates(baseline)),
        baseline,
        run_at,
        policy,
    )


def build_reports_from_metrics(
    batch_metrics: DataFrame,
    baseline: Baseline,
    run_at: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build :func:`batch_reports` from each batch's quality metrics and :func:`drift_aggregates`."""

    def count_alerts(severity: str) -> Column:
        return size(
            F.filter("drift_alerts", lambda alert: alert["severity"] == severity)
        )

    critical_alerts = count_alerts("CRITICAL")
    return _with_drift_alerts(with_checks(batch_metrics), baseline, policy).select(
        "batch_id",
        lit(run_at).alias("run_at"),
        "total_records",
        "checks",
        "failed_checks",
        "quality_passed",
        "quality_score",
        "quality_score_compat",
        "psi",
        "drift_alerts",
        critical_alerts.alias("critical_alerts"),
        count_alerts("WARNING").alias("warning_alerts"),
        (col("quality_passed") & (critical_alerts == 0)).alias("healthy"),
        lit(baseline.computed_at).cast(TIMESTAMP).alias("baseline_date"),
        lit(baseline.totals["n_records"]).cast(BIGINT).alias("baseline_records"),
    )


def drift_alerts(reports: DataFrame) -> DataFrame:
    """Explode the output of :func:`batch_reports` into one row per drift alert."""
    return reports.select("batch_id", inline_outer("drift_alerts")).filter(
        isnotnull("severity")
    )


def drift_aggregates(baseline: Baseline) -> list[Column]:
    """Return the per-batch aggregate expressions used for drift detection."""
    return [*metric_totals(), *baseline.amounts.measures("amount_cad")]


def _with_drift_alerts(
    batch_metrics: DataFrame, baseline: Baseline, policy: Policy
) -> DataFrame:
    alerts = concat(_psi_alerts(policy), _metric_alerts(baseline, policy))
    return stability.with_psi(batch_metrics).withColumn("drift_alerts", alerts)


def _psi_alerts(policy: Policy) -> Column:
    psi = col("psi").cast(_VALUE_TYPE)
    message = format_string(_PSI_MESSAGE, psi.cast(TEXT), lit(str(policy.psi_drift)))
    metric = lit("transaction_amount_distribution")
    alert = struct(
        metric, stability.classify_psi_severity(policy), lit(0), psi, lit(0), message
    )
    return _filter_triggered_alerts(array(alert.cast(DRIFT_ALERT_SCHEMA)))


def _metric_alerts(baseline: Baseline, policy: Policy) -> Column:
    def comparison(metric: str, threshold: Number | None) -> Column:
        numerator, denominator = RATIOS[metric]
        return struct(
            lit(metric).alias("metric"),
            lit(_METRIC_LABELS[metric]).alias("label"),
            lit(threshold).cast(_THRESHOLD_TYPE).alias("limit"),
            lit(f"{float((threshold or 0) * 100):g}").alias("limit_pct"),
            col(numerator).cast(MONEY_TOTAL).alias("part"),
            col(denominator).alias("whole"),
            lit(baseline.totals[numerator]).cast(MONEY_TOTAL).alias("base_part"),
            lit(baseline.totals[denominator]).cast(BIGINT).alias("base_whole"),
        )

    comparisons = array(
        comparison("flag_rate", policy.flag_rate_limit),
        comparison("structuring_rate", policy.structuring_rate_limit),
        comparison("amount_mean", policy.amount_mean_limit),
        comparison("hrc_rate", policy.hrc_rate_limit),
    )
    return _filter_triggered_alerts(transform(comparisons, _metric_alert))


def _metric_alert(comparison: Column) -> Column:
    numerator = comparison["part"]
    denominator = comparison["whole"]
    base_numerator = comparison["base_part"]
    base_denominator = comparison["base_whole"]
    # Over a common denominator, the relative change is abs_diff / expected.
    expected = when(
        (base_numerator > 0) & (denominator > 0), base_numerator * denominator
    )
    abs_diff = F.abs(numerator * base_denominator - expected)
    tolerance = expected * comparison["limit"]
    severity = when(abs_diff > tolerance * 2, "CRITICAL").when(
        abs_diff >= tolerance, "WARNING"
    )

    baseline_value = rounded_ratio(base_numerator, base_denominator, 4).cast(
        _VALUE_TYPE
    )
    current_value = rounded_ratio(numerator, denominator, 4).cast(_VALUE_TYPE)
    pct_change = rounded_ratio(abs_diff * 100, expected, 1).cast(_PCT_CHANGE_TYPE)
    message_args = (
        comparison["label"],
        pct_change,
        comparison["limit_pct"],
        baseline_value,
        current_value,
    )
    message = format_string(
        _METRIC_MESSAGE, *(value.cast(TEXT) for value in message_args)
    )
    return struct(
        comparison["metric"],
        severity,
        baseline_value,
        current_value,
        pct_change,
        message,
    ).cast(DRIFT_ALERT_SCHEMA)


def _filter_triggered_alerts(alerts: Column) -> Column:
    return F.filter(alerts, lambda alert: alert["severity"].isNotNull())
