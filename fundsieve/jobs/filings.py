"""Regulatory extracts. These jobs only write files and do not submit them to the regulator."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from fundsieve.functions.arithmetic import null_to_false, or_zero
from fundsieve.functions.rules import is_escalated
from fundsieve.operators.filings import (
    consolidated_filings,
    filing_decisions,
    filing_records,
    large_cash_reports,
)
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import temporary_table
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import ALERTS
from fundsieve.sources.tables import AppendOnlyTable


class Filings(NamedTuple):
    """Filing results: a ``ledger`` row for each processed alert, and the ``outbox`` records."""

    ledger: DataFrame
    outbox: DataFrame

    def account(self, queue_df: DataFrame) -> DataFrame:
        """Return each alert's outcome and whether it is ``still_escalated`` in ``queue_df``."""
        totals_df = self.outbox.selectExpr(
            "filing_id", "alert_count AS filing_alerts", "total_amount AS filing_amount"
        )
        current_status_df = queue_df.select(
            "alert_id", is_escalated().alias("still_escalated")
        )
        return (
            lookup_join(self.ledger, totals_df, "filing_id")
            .join(current_status_df, "alert_id", "left")
            .select(
                *("alert_id", "customer_id", "month", "run_no", "outcome"),
                *totals_df.columns[1:],
                null_to_false("still_escalated").alias("still_escalated"),
            )
        )


def extract_large_cash(
    transactions: DataFrame,
    customers: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append previously unreported large cash transactions and return the full extract."""
    extract = AppendOnlyTable(transactions.sparkSession, f"{folder}/large_cash")
    extract.append_new(
        large_cash_reports(transactions, customers, policy), ["transaction_id"]
    )
    return extract.read()


def extract_suspicious_reports(
    alerts: DataFrame, customers: DataFrame, folder: str
) -> DataFrame:
    """File escalated alerts with their transaction ids and return consolidated monthly filings."""
    filings = file_escalations(alerts, customers, folder, list_transactions=True)
    return consolidated_filings(filings.outbox)


def file_escalations(
    alerts: DataFrame,
    customers: DataFrame,
    folder: str,
    run_no: int = 1,
    list_transactions: bool = False,
) -> Filings:
    """File escalated alerts not processed by a previous run as JSON records in an outbox.

    Alerts for an already filed month go into an amendment. Alerts with no date or an unknown
    customer are quarantined in ``set_aside``. Output is append-only, and a run with no new alerts
    writes nothing. The run number is the greater of ``run_no`` and the last run number plus one.

    Decisions are committed to the ledger first. The outbox and quarantine table are derived from
    the ledger, so the next run can complete them after an interruption.
    """
    spark = alerts.sparkSession
    ledger = AppendOnlyTable(spark, f"{folder}/ledger")
    quarantine = AppendOnlyTable(spark, f"{folder}/set_aside")
    previous_entries, last_run_no = None, 0
    if ledger.exists():
        previous_entries = ledger.read()
        (last_run_no,) = ledger.last_commit().agg(or_zero(F.max("run_no"))).first()
    run_no = max(run_no, last_run_no + 1)
    decisions = filing_decisions(alerts, customers, previous_entries, run_no)
    schema = filing_records(decisions, list_transactions).schema
    outbox = AppendOnlyTable(spark, f"{folder}/outbox", schema, "json")

    def write_outputs(entries: DataFrame, commit_label: str) -> None:
        rejected_df = entries.filter(isnotnull("problem")).select(
            *ALERTS.names, "problem"
        )
        run_together(
            spark,
            partial(
                outbox.append_once,
                filing_records(entries, list_transactions),
                commit_label,
            ),
            partial(quarantine.append_once, rejected_df, commit_label),
        )

    if previous_entries is not None:
        write_outputs(ledger.last_commit(), f"run-{last_run_no}")
    with temporary_table(spark, decisions) as staged_decisions:
        if previous_entries is None or not staged_decisions.isEmpty():
            write_outputs(ledger.append(staged_decisions), f"run-{run_no}")
    return Filings(ledger.read(), outbox.read())
