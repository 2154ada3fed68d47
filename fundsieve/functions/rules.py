"""Row-level predicates for screening transactions and checking alert status."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from fundsieve.policy import DEFAULT_POLICY, Number, Policy
from fundsieve.vocabulary import (
    CASH_TYPES,
    CLOSED,
    ESCALATED,
    HIGH_RISK_JURISDICTION,
    ROUND_AMOUNT_CASH,
    STRUCTURING,
    UNDER_REVIEW,
)


class Rule(NamedTuple):
    """A reason for flagging a transaction and the condition that triggers it."""

    reason: str
    condition: Column


def is_cash() -> Column:
    """Match cash deposits and withdrawals."""
    return col("transaction_type").isin(*CASH_TYPES)


def in_high_risk_country(policy: Policy = DEFAULT_POLICY) -> Column:
    """Match transactions with a counterparty in a high-risk country, regardless of amount."""
    return col("counterparty_country").isin(*policy.high_risk_countries)


def is_large(policy: Policy = DEFAULT_POLICY) -> Column:
    """Match amounts above the large-amount threshold used for tracing."""
    return col("amount_cad") > policy.large_amount


def is_high_value(policy: Policy = DEFAULT_POLICY) -> Column:
    """Match amounts above the high-value threshold used for prioritization."""
    return col("amount_cad") > policy.high_value_amount


def is_structuring_hit(policy: Policy = DEFAULT_POLICY) -> Column:
    """Match cash transactions in the structuring band just below the reporting threshold."""
    lower_bound = policy.reporting_threshold - policy.structuring_band
    return is_cash() & _is_between_floor_and_threshold(lower_bound, policy)


def rule_near_threshold(policy: Policy = DEFAULT_POLICY) -> Column:
    """Screen for transactions of any type just below the reporting threshold."""
    return _is_between_floor_and_threshold(policy.near_threshold_floor, policy)


def rule_round_cash(policy: Policy = DEFAULT_POLICY) -> Column:
    """Screen for cash transactions in large round amounts."""
    return is_cash() & col("amount_cad").isin(*policy.round_amounts)


def rule_high_risk_country(policy: Policy = DEFAULT_POLICY) -> Column:
    """Screen for large transactions with a counterparty in a high-risk country."""
    return in_high_risk_country(policy) & is_large(policy)


def screening_rules(policy: Policy = DEFAULT_POLICY) -> list[Rule]:
    """Return the three screening rules in order of precedence."""
    return [
        Rule(ROUND_AMOUNT_CASH, rule_round_cash(policy)),
        Rule(STRUCTURING, rule_near_threshold(policy)),
        Rule(HIGH_RISK_JURISDICTION, rule_high_risk_country(policy)),
    ]


def first_matching_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first matching rule, or null if none matches."""
    return coalesce(*(when(rule.condition, rule.reason) for rule in rules))


def is_open() -> Column:
    """Match alerts awaiting an analyst's decision."""
    return col("status") == UNDER_REVIEW


def is_escalated() -> Column:
    """Match alerts escalated to the regulator."""
    return col("status") == ESCALATED


def is_decided() -> Column:
    """Match alerts that were either escalated or closed as false positives."""
    return col("status").isin(ESCALATED, CLOSED)


def _is_between_floor_and_threshold(lower_bound: Number, policy: Policy) -> Column:
    amount = col("amount_cad")
    return (amount >= lower_bound) & (amount < policy.reporting_threshold)
