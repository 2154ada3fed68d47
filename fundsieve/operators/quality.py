"""Data quality checks that protect transaction monitoring from invalid data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from fundsieve.functions.arithmetic import null_to_false, or_zero, percent
from fundsieve.functions.dates import date_literal, parse_iso_date
from fundsieve.plans.frames import row_count, combine_summaries, stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize_for_join
from fundsieve.schemas import TEXT

# The quality score is scaled to eight issues, but only four are checked, so its minimum is 50.
_ISSUE_SCALE = 8

# Points per passed batch check on the current scale (max 100) and the legacy scale (max 125).
_CHECK_POINTS = 20
_CHECK_POINTS_COMPAT = 25

GATE_ASSERTIONS = ("count_ok", "amounts_ok", "dates_ok")


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the ids of customers with no transactions."""
    active_ids = transactions.select("customer_id").distinct()
    return customers.select("customer_id").join(active_ids, "customer_id", "left_anti")


def quality_issues(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return each data quality issue found in the stored tables, with its count and severity."""
    error_aggregates = (
        count_if(condition).alias(name)
        for name, condition in row_error_conditions(as_of).items()
    )
    return build_issues_from_counts(
        transactions.agg(*error_aggregates), inactive_customers(customers, transactions)
    )


def row_error_conditions(as_of: date) -> dict[str, Column]:
    """Return the row-level error conditions for stored transactions, keyed by name."""
    return {
        "untyped": isnull("transaction_type"),
        "non_positive": col("amount_cad") <= 0,
        "future": col("transaction_date") > date_literal(as_of),
    }


def build_issues_from_counts(
    error_counts: DataFrame, inactive_ids: DataFrame
) -> DataFrame:
    """Build :func:`quality_issues` output from error counts and inactive customer ids.

    ``error_counts`` is a single row with a count for each of the :func:`row_error_conditions`.
    """

    def build_issue(name: str, count_col: str, severity: str) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col(count_col).alias("issue_count"),
            lit(severity).alias("severity"),
        )

    counts = combine_summaries(error_counts, row_count(inactive_ids, "inactive"))
    # Check names and severities as displayed in the report.
    issues = array(
        build_issue("Missing transaction_type", "untyped", "High"),
        build_issue("Non-positive transaction amounts", "non_positive", "High"),
        build_issue("Future-dated transactions", "future", "Medium"),
        build_issue("Customers with zero transactions", "inactive", "Low"),
    )
    return counts.select(inline(issues)).filter(col("issue_count") > 0)


def quality_summary(issues: DataFrame) -> DataFrame:
    """Summarise :func:`quality_issues` as one row of issue counts and a quality score."""
    return issues.agg(
        count("*").alias("total_issues"),
        count_if(col("severity") == "High").alias("high_severity"),
        percent(_ISSUE_SCALE - count("*"), lit(_ISSUE_SCALE)).alias(
            "data_quality_score"
        ),
    )


def batch_quality(batches: DataFrame) -> DataFrame:
    """Return one row per batch with the results of the five ``checks`` and its quality scores."""
    return with_checks(compute_batch_metrics(batches))


def compute_batch_metrics(batches: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute :func:`error_count_aggregates`, ``distinct_ids`` and ``extra_aggregates`` per batch."""
    metrics = batches.groupBy("batch_id").agg(
        *error_count_aggregates(batches), *extra_aggregates
    )
    # Run the distinct count separately so that only the ids are shuffled at row level.
    id_counts = batches.groupBy("batch_id").agg(
        count_distinct("transaction_id").alias("distinct_ids")
    )
    return metrics.join(id_counts, "batch_id")


def error_count_aggregates(batches: DataFrame) -> list[Column]:
    """Return aggregate expressions for the total row count and the count of each error type."""
    transaction_date = col("transaction_date")
    if batches.schema["transaction_date"].dataType == TEXT:
        transaction_date = parse_iso_date(transaction_date)
    return [
        count("*").alias("total_records"),
        count_if(isnull("amount_cad")).alias("null_amounts"),
        count_if(col("amount_cad") <= 0).alias("non_positive"),
        count_if(transaction_date.isNull()).alias("bad_dates"),
        count_if(isnull("transaction_type")).alias("untyped"),
    ]


def with_checks(metrics: DataFrame) -> DataFrame:
    """Convert :func:`compute_batch_metrics` output into :func:`batch_quality` results."""

    def build_check(
        name: str, failed_count: Column, extra_failures: Column | int = 0
    ) -> Column:
        return struct(
            lit(name).alias("check_name"),
            (failed_count + extra_failures == 0).alias("passed"),
            failed_count.alias("failed_count"),
        )

    checks = array(
        build_check("no_null_amounts", col("null_amounts")),
        build_check(
            "positive_amounts", col("non_positive"), extra_failures=col("null_amounts")
        ),
        build_check("valid_dates", col("bad_dates")),
        build_check("no_duplicate_txn_ids", col("total_records") - col("distinct_ids")),
        build_check("valid_transaction_types", col("untyped")),
    )
    passed_count = size(F.filter("checks", lambda result: result["passed"]))
    return (
        metrics.withColumn("checks", checks)
        .drop("null_amounts", "non_positive", "bad_dates", "untyped", "distinct_ids")
        .withColumns(
            {
                "failed_checks": size("checks") - passed_count,
                "quality_passed": size("checks") == passed_count,
                "quality_score": passed_count * _CHECK_POINTS,
                "quality_score_compat": passed_count * _CHECK_POINTS_COMPAT,
            }
        )
    )


def check_results(quality: DataFrame) -> DataFrame:
    """Explode :func:`batch_quality` output or monitoring reports to one row per batch and check."""
    return quality.select("batch_id", inline("checks"))


def release_decisions(batches: DataFrame, manifests: DataFrame) -> DataFrame:
    """Evaluate the release gate for each batch in ``batches`` or ``manifests``.

    A batch is released if it has the expected row count, positive amounts and no missing dates.
    """
    metrics = batches.groupBy("batch_id").agg(*_gate_aggregates())
    expected_counts = manifests.groupBy("batch_id").agg(
        F.sum("declared_rows").alias("expected_rows")
    )
    return _evaluate_release_gate(
        metrics.join(expected_counts, "batch_id", "full"), "batch_id"
    )


def validate_dataset(transactions: DataFrame, expected_rows: int | Column) -> DataFrame:
    """Evaluate the release gate on a whole dataset and return a single result row."""
    metrics = transactions.agg(*_gate_aggregates())
    return _evaluate_release_gate(
        metrics.withColumn("expected_rows", lit(expected_rows).cast("bigint"))
    )


def alert_reconciliation(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reconcile alerts against transactions and return one row per discrepancy.

    Each flagged transaction should have exactly one alert with the same amount.
    """
    flagged_or_alerted_ids = stack(transactions.filter("is_flagged"), alerts).select(
        "transaction_id"
    )
    candidate_transactions = lookup_join(
        transactions.select("transaction_id", "amount_cad", "is_flagged"),
        materialize_for_join(flagged_or_alerted_ids.distinct()),
        "transaction_id",
        "left_semi",
    )

    txn_rows = col("txn_rows")
    alert_count = col("alert_count")
    is_flagged = col("flagged")
    counts_by_id = (
        stack(
            candidate_transactions.withColumn("is_alert", lit(False)),
            alerts.select("transaction_id", "amount_cad", lit(True).alias("is_alert")),
        )
        .groupBy("transaction_id", "amount_cad")
        .agg(
            count_if(~col("is_alert")).alias("txn_rows"),
            count_if("is_alert").alias("alert_count"),
            bool_or(null_to_false("is_flagged")).alias("flagged"),
        )
        .groupBy("transaction_id")
        .agg(
            bool_or(txn_rows == 0).alias("stray_amount"),
            F.sum(txn_rows).alias("txn_rows"),
            F.sum(alert_count).alias("alert_count"),
            bool_or(is_flagged).alias("flagged"),
        )
    )
    findings = array(
        when(alert_count == 0, "missing_alert"),
        when(txn_rows == 0, "unknown_transaction"),
        when((txn_rows > 0) & ~is_flagged, "not_flagged"),
        when(alert_count > 1, "repeated_alert"),
        when((txn_rows > 0) & col("stray_amount"), "amount_mismatch"),
    )
    return counts_by_id.select(
        "transaction_id", explode(findings).alias("finding"), txn_rows, alert_count
    ).filter(isnotnull("finding"))


def _gate_aggregates() -> list[Column]:
    date_string = nullif(col("transaction_date").cast("string"), lit(""))
    return [
        count("*").alias("row_count"),
        F.min("amount_cad").alias("min_amount"),
        count_if(date_string.isNull()).alias("missing_dates"),
    ]


def _evaluate_release_gate(metrics: DataFrame, *keys: str) -> DataFrame:
    row_count = or_zero("row_count")
    missing_dates = or_zero("missing_dates")
    return metrics.select(
        *keys,
        row_count.alias("row_count"),
        "expected_rows",
        "min_amount",
        missing_dates.alias("missing_dates"),
        null_to_false(row_count == col("expected_rows")).alias("count_ok"),
        null_to_false(col("min_amount") > 0).alias("amounts_ok"),
        (missing_dates == 0).alias("dates_ok"),
    ).withColumn("released", col("count_ok") & col("amounts_ok") & col("dates_ok"))
