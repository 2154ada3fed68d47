"""Feature engineering for the transaction and alert scoring models.

Every feature is a small, non-null integer. Amounts are bucketed on a log2 scale, so the number of
distinct examples stays bounded as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    datediff,
    getbit,
    isnotnull,
    lit,
    log2,
    rint,
    shiftleft,
    when,
)

from fundsieve.functions import rules
from fundsieve.functions.arithmetic import null_to_false
from fundsieve.plans.joins import hot_keys, partitioned_join, partitioned_aggregate
from fundsieve.plans.sizes import estimate_partitions_for_tables
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.warehouse import Book
from fundsieve.vocabulary import BUSINESS_SEGMENTS, HIGH, MEDIUM, WIRE_TRANSFER

_PAYMENT_FEATURES = (
    "flagged",
    "wire",
    "structuring_hit",
    "round_cash",
    "high_risk_country",
)
_CUSTOMER_FEATURES = ("rated_medium", "rated_high", "politically_exposed", "business")
_AMOUNT_FEATURES = ("amount_log2", "amount_to_income_log2")
_CONTEXT_FEATURES = ("new_account", *_AMOUNT_FEATURES)
FEATURES = (*_PAYMENT_FEATURES, *_CUSTOMER_FEATURES, *_CONTEXT_FEATURES)
_RULE_FEATURES = ("cash", "near_threshold", "high_value", "any_rule")
SCREENING_FEATURES = (
    *(name for name in FEATURES if name != "flagged"),
    *_RULE_FEATURES,
)

_NEW_ACCOUNT_DAYS = 730


def transaction_examples(tables: Book, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per dated transaction id with ``day``, features and an escalation ``label``.

    Duplicate ids are merged using the earliest date and the maximum of each feature.
    """
    feature_cols = _payment_features(policy)
    return label_examples(
        _aggregate_by_transaction_id(
            tables.transactions, tables.customers, feature_cols, FEATURES
        ),
        tables.alerts,
    )


def screening_examples(
    transactions: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per transaction id with ``day`` and features independent of flags and alerts."""
    feature_cols = [
        *_flag_independent_features(policy),
        _indicator(rules.is_cash()).alias("cash"),
        _indicator(rules.rule_near_threshold(policy)).alias("near_threshold"),
        _indicator(rules.is_high_value(policy)).alias("high_value"),
        _indicator(
            rules.first_matching_reason(rules.screening_rules(policy)).isNotNull()
        ).alias("any_rule"),
    ]
    return _aggregate_by_transaction_id(
        transactions, customers, feature_cols, SCREENING_FEATURES
    )


def label_examples(examples: DataFrame, alerts: DataFrame) -> DataFrame:
    """Drop undated transactions and add a ``label`` that is true for those with an escalated alert."""
    escalated = alerts.filter(rules.is_escalated()).select("transaction_id").distinct()
    labels = escalated.withColumn("label", lit(True))
    return (
        examples.filter(isnotnull("day"))
        .join(labels.hint("shuffle_hash"), "transaction_id", "left")
        .withColumn("label", null_to_false("label"))
    )


def alert_examples(tables: Book, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per dated alert with ``day``, features and ``label`` (null if undecided)."""
    alerts = tables.alerts.filter(isnotnull("alert_date")).select(
        "alert_id",
        "transaction_id",
        "customer_id",
        col("alert_date").alias("day"),
        "amount_cad",
        when(rules.is_decided(), rules.is_escalated()).alias("label"),
    )
    payments = tables.transactions.select("transaction_id", *_payment_features(policy))
    examples = _with_customer_features(
        _with_payment_features(alerts, payments), tables.customers, alerts
    )
    return examples.select("alert_id", "day", *FEATURES, "label")


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _int_log2(ratio: Column) -> Column:
    """Return log2 of ``ratio`` rounded to an integer, or 0 if ``ratio`` is null or not positive."""
    return when(ratio > 0, rint(log2(ratio)).cast("int")).otherwise(0)


def _aggregate_by_transaction_id(
    transactions: DataFrame,
    customers: DataFrame,
    feature_cols: list[Column],
    feature_names: tuple[str, ...],
) -> DataFrame:
    day = col("transaction_date").alias("day")
    payments = transactions.select(
        "transaction_id", "customer_id", day, "amount_cad", *feature_cols
    )
    # Pack the binary features into a bitmask so they are shuffled and aggregated as one column.
    bit_positions = {
        name: bit
        for bit, name in enumerate(feature_names)
        if name not in _AMOUNT_FEATURES
    }
    bitmask = sum(shiftleft(name, bit) for name, bit in bit_positions.items())
    features_df = _with_customer_features(payments, customers, transactions).withColumn(
        "bits", bitmask
    )
    agg_exprs = [
        F.min("day").alias("day"),
        bit_or("bits").alias("bits"),
        *(F.max(name).alias(name) for name in _AMOUNT_FEATURES),
    ]
    hot_ids = hot_keys(transactions, "transaction_id")
    num_partitions = estimate_partitions_for_tables(transactions)
    return (
        partitioned_aggregate(
            features_df, ["transaction_id"], agg_exprs, hot_ids, num_partitions
        )
        .withColumns(
            {
                name: getbit("bits", lit(bit)).cast("int")
                for name, bit in bit_positions.items()
            }
        )
        .select("transaction_id", "day", *feature_names)
    )


def _payment_features(policy: Policy) -> list[Column]:
    return [
        _indicator(col("is_flagged")).alias("flagged"),
        *_flag_independent_features(policy),
    ]


def _flag_independent_features(policy: Policy) -> list[Column]:
    return [
        _indicator(col("transaction_type") == WIRE_TRANSFER).alias("wire"),
        _indicator(rules.is_structuring_hit(policy)).alias("structuring_hit"),
        _indicator(rules.rule_round_cash(policy)).alias("round_cash"),
        _indicator(rules.in_high_risk_country(policy)).alias("high_risk_country"),
    ]


def _with_payment_features(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the maximum of each feature across the payments matching the alert's transaction id."""
    join_key = "transaction_id"
    hot_ids = hot_keys(payments, join_key)
    num_partitions = estimate_partitions_for_tables(alerts)
    alerted_ids = alerts.select(join_key).distinct()
    semi_join_partitions = max(num_partitions, estimate_partitions_for_tables(payments))
    alerted_payments = partitioned_join(
        payments, alerted_ids, join_key, hot_ids, semi_join_partitions, "left_semi"
    )
    agg_exprs = [F.max(name).alias(name) for name in _PAYMENT_FEATURES]
    features_df = partitioned_aggregate(
        alerted_payments, [join_key], agg_exprs, hot_ids, num_partitions
    )
    joined = partitioned_join(
        alerts, features_df, join_key, hot_keys(alerts, join_key), num_partitions
    )
    return joined.fillna(0, _PAYMENT_FEATURES)


def _with_customer_features(
    df: DataFrame, customers: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Add customer and context features to ``df``.

    ``source_df`` is the table ``df`` was derived from, used to find hot keys and size the join.
    """
    profiles = customers.select(
        "customer_id",
        _indicator(col("risk_rating") == MEDIUM).alias("rated_medium"),
        _indicator(col("risk_rating") == HIGH).alias("rated_high"),
        _indicator(col("is_pep")).alias("politically_exposed"),
        _indicator(col("segment").isin(*BUSINESS_SEGMENTS)).alias("business"),
        "account_opened",
        when(col("monthly_income_est") > 0, col("monthly_income_est")).alias("income"),
    )
    amount = col("amount_cad").cast("double")
    hot_ids = hot_keys(source_df, "customer_id")
    num_partitions = estimate_partitions_for_tables(source_df, customers)
    return (
        partitioned_join(df, profiles, "customer_id", hot_ids, num_partitions)
        .fillna(0, _CUSTOMER_FEATURES)
        .withColumns(
            {
                "new_account": _indicator(
                    datediff("day", "account_opened") < _NEW_ACCOUNT_DAYS
                ),
                "amount_log2": _int_log2(amount),
                "amount_to_income_log2": _int_log2(amount / col("income")),
            }
        )
    )
