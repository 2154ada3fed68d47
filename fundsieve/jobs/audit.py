"""Audit log of risk scoring decisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundsieve.functions.dates import date_literal
from fundsieve.operators.risk_history import compute_scores_as_of
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.tables import AppendOnlyTable
from fundsieve.sources.warehouse import Book


def log_scoring_runs(
    tables: Book,
    run_dates: Sequence[date],
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Log every customer's score and features as of each run date, and return the log.

    Each run is appended as one commit, in date order. Runs already logged are never modified. All
    pending runs are computed in a single scan of the tables.
    """
    score_log = AppendOnlyTable(tables.customers.sparkSession, f"{folder}/score_log")
    pending_dates = [
        day for day in sorted(set(run_dates)) if not score_log.has(day.isoformat())
    ]
    if pending_dates:
        scores_df = materialize(compute_scores_as_of(tables, pending_dates, policy))
        for day in pending_dates:
            score_log.append_once(
                scores_df.filter(col("as_of") == date_literal(day)), day.isoformat()
            )
    return score_log.read()
