"""Regulatory reports and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from fundsieve.functions.arithmetic import null_to_false
from fundsieve.functions.dates import month_start
from fundsieve.functions.rules import is_cash, is_escalated
from fundsieve.plans.joins import lookup_join
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import ALERTS, MONEY_TOTAL, TEXT

_FILING_KEYS = ("customer_id", "month")
_REPORT_COLUMNS = ("customer_id", "transaction_date", "transaction_type", "amount_cad")
_PROFILE_COLUMNS = ("segment", "country_of_origin", "is_pep")


def large_cash_reports(
    transactions: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return cash transactions at or above the reporting threshold, with customer profiles.

    Rows are deduplicated by transaction id, preferring the largest amount, then the earliest and
    most complete record.
    """
    reportable = transactions.filter(
        is_cash() & (col("amount_cad") >= policy.reporting_threshold)
    )
    dedup_order = struct(
        -col("amount_cad"),
        isnull("transaction_date"),
        "transaction_date",
        isnull("customer_id"),
        "customer_id",
        "transaction_type",
        "amount_cad",
    )
    reports = (
        reportable.groupBy("transaction_id")
        .agg(F.min(dedup_order).alias("best"), count("*").alias("source_rows"))
        .select(
            "transaction_id",
            *(f"best.{name}" for name in _REPORT_COLUMNS),
            "source_rows",
        )
    )
    profiles = customers.select(
        "customer_id", lit(True).alias("known"), *_PROFILE_COLUMNS
    )
    return lookup_join(reports, profiles, "customer_id", keys_like=reportable).select(
        *reports.columns,
        null_to_false("known").alias("customer_known"),
        *_PROFILE_COLUMNS,
    )


def filing_decisions(
    alerts: DataFrame, customers: DataFrame, ledger: DataFrame | None, run_no: int
) -> DataFrame:
    """Assign a filing outcome to each escalated alert not in the ``ledger`` of earlier runs.

    The ``outcome`` is ``original``, or ``amendment`` if that customer and month were already filed.
    Both get a ``filing_id``, and an amendment references the original in ``amends``. Alerts with an
    unknown customer or no date are marked ``set_aside``, with the reason in ``problem``.
    """
    escalated = alerts.filter(is_escalated()).select(
        *ALERTS.names, month_start("alert_date")
    )
    pending = escalated.withColumn("amends", lit(None).cast(TEXT))
    if ledger is not None:
        original_filings = (
            ledger.filter("outcome = 'original'")
            .select(*_FILING_KEYS, "filing_id")
            .distinct()
        )
        unprocessed = escalated.join(ledger, "alert_id", "left_anti")
        pending = lookup_join(
            unprocessed,
            original_filings.toDF(*_FILING_KEYS, "amends"),
            _FILING_KEYS,
            keys_like=escalated,
        )

    profiles = customers.select(
        "customer_id", lit(True).alias("known"), "risk_rating", "is_pep"
    )
    rejection_reason = when(isnull("known"), "unknown_customer").when(
        isnull("month"), "undated"
    )
    filing_type = when(isnull("amends"), "original").otherwise("amendment")
    return lookup_join(pending, profiles, "customer_id", keys_like=escalated).select(
        *escalated.columns,
        "risk_rating",
        "is_pep",
        lit(run_no).alias("run_no"),
        when(rejection_reason.isNull(), filing_type)
        .otherwise("set_aside")
        .alias("outcome"),
        when(
            rejection_reason.isNull(), concat_ws("/", *_FILING_KEYS, lit(run_no))
        ).alias("filing_id"),
        "amends",
        rejection_reason.alias("problem"),
    )


def filing_records(decisions: DataFrame, include_details: bool) -> DataFrame:
    """Aggregate the output of :func:`filing_decisions` into one record per filing.

    ``include_details`` adds arrays of transaction ids and flag reasons, so all of a filing's
    transaction ids must fit in a single row.
    """
    detail_aggregates = [
        sort_array(collect_set("transaction_id")).alias("transaction_ids"),
        sort_array(collect_set(nullif("flag_reason", lit("")))).alias("reasons"),
    ]
    return (
        decisions.filter(isnotnull("filing_id"))
        .groupBy(
            "filing_id", "amends", *_FILING_KEYS, "risk_rating", "is_pep", "run_no"
        )
        .agg(
            count("*").alias("alert_count"),
            F.sum("amount_cad").alias("total_amount"),
            *(detail_aggregates if include_details else []),
        )
    )


def consolidated_filings(records: DataFrame) -> DataFrame:
    """Merge original filings and their amendments into one row per customer and month."""
    return records.groupBy(*_FILING_KEYS).agg(
        *(max_by(name, "run_no").alias(name) for name in ("risk_rating", "is_pep")),
        F.sum("alert_count").alias("alert_count"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        *(
            sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
            for name in ("transaction_ids", "reasons")
        ),
    )
