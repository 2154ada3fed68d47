"""Transaction screening and alert generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, get, lit, md5, struct, substring

from fundsieve.functions.arithmetic import null_to_false
from fundsieve.functions.rules import (
    Rule,
    first_matching_reason,
    rule_high_risk_country,
    rule_near_threshold,
    rule_round_cash,
    screening_rules,
)
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import UNSCREENED_TRANSACTIONS
from fundsieve.vocabulary import UNDER_REVIEW


def rule_hits(transactions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return transactions that match any screening rule, with a boolean column per rule."""
    near_threshold = rule_near_threshold(policy)
    round_cash = rule_round_cash(policy)
    high_risk_country = rule_high_risk_country(policy)
    return transactions.filter(near_threshold | round_cash | high_risk_country).select(
        "transaction_id",
        "customer_id",
        "amount_cad",
        null_to_false(near_threshold).alias("near_threshold"),
        null_to_false(round_cash).alias("round_cash"),
        null_to_false(high_risk_country).alias("high_risk_country"),
    )


def flag_transactions(
    transactions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Set ``is_flagged`` and ``flag_reason`` from the first matching rule.

    Pass ``rules`` to override the policy's three screening rules.
    """
    reason = first_matching_reason(rules or screening_rules(policy))
    return transactions.withColumns(
        {"is_flagged": reason.isNotNull(), "flag_reason": reason}
    )


def screen_feed(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop exact duplicates from an at-least-once feed and flag its transactions."""
    return flag_transactions(
        feed.select(*UNSCREENED_TRANSACTIONS.names).distinct(), policy
    )


def deduplicate_flagged_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first flagged row per transaction id, ordered by the remaining columns."""
    first_row = F.min(struct(*transactions.drop("transaction_id").columns)).alias("row")
    deduplicated = (
        transactions.filter("is_flagged").groupBy("transaction_id").agg(first_row)
    )
    return deduplicated.select("transaction_id", "row.*")


def derive_alerts(transactions: DataFrame) -> DataFrame:
    """Create one open alert per flagged transaction. Expects one row per transaction id.

    The alert id is derived from the transaction id, so replays are idempotent.
    """
    return transactions.filter("is_flagged").select(
        concat(lit("ALT-"), "transaction_id").alias("alert_id"),
        "transaction_id",
        "customer_id",
        col("transaction_date").alias("alert_date"),
        "flag_reason",
        "amount_cad",
        lit(UNDER_REVIEW).alias("status"),
    )


def assign_alerts(alerts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assign alerts evenly by transaction id hash, so a transaction's alerts share an analyst."""
    digest = conv(substring(md5("transaction_id"), 1, 8), 16, 10).cast("bigint")
    analyst_index = (digest % len(policy.analysts)).cast("int")
    return alerts.withColumn(
        "assigned_to", get(lit(list(policy.analysts)), analyst_index)
    )
