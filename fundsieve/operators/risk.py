"""Customer risk scoring based on rating, PEP status, flags, jurisdictions and escalations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    struct,
    when,
)

from fundsieve.functions.arithmetic import or_zero
from fundsieve.functions.rules import in_high_risk_country, is_escalated
from fundsieve.functions.text import map_lookup
from fundsieve.plans.frames import stack
from fundsieve.plans.ordering import get_top_rows
from fundsieve.policy import DEFAULT_POLICY, Number, Policy
from fundsieve.schemas import SCORE
from fundsieve.sources.warehouse import Book
from fundsieve.vocabulary import ALL, CRITICAL, HIGH, LOW, MEDIUM, RISK_TIERS

# Points and caps for the five score components, and the cap on the total score.
RATING_POINTS = {LOW: 10, MEDIUM: 40, HIGH: 70}
PEP_POINTS = 20
BEHAVIOUR_POINTS = 30
JURISDICTION_POINTS, JURISDICTION_CAP = 3, 15
ESCALATION_POINTS, ESCALATION_CAP = 10, 20
MAX_SCORE = 100

# The boundaries between the four tiers are at scores of 25, 50 and 75.
TIER_WIDTH = 25

COUNT_COLUMNS = ("total_txns", "flagged_txns", "hrc_txn_count", "escalations")
SCORE_COMPONENTS = (
    "score_base",
    "score_pep",
    "score_behaviour",
    "score_jurisdiction",
    "score_escalations",
)
RISK_RESULT_COLUMNS = ("composite_risk_score", "risk_tier")

_FEATURES = (
    "total_txns",
    "flagged_txns",
    "total_amount",
    "hrc_txn_count",
    "escalations",
)
_LISTING_COLUMNS = (
    "customer_id",
    "segment",
    *RISK_RESULT_COLUMNS,
    "flagged_txns",
    "escalations",
)


def risk_events(
    transactions: DataFrame, alerts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Union transactions and alerts into dated events holding customer feature increments.

    Combining both tables lets streaming and historical queries use a single aggregation.
    """
    return stack(
        _build_transaction_events(transactions, policy), _build_alert_events(alerts)
    )


def sum_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum events into features, grouped by customer and ``extra_keys``."""
    sum_exprs = [
        or_zero(F.sum(name)).alias(name) for name in _FEATURES if name in events.columns
    ]
    return (
        events.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *extra_keys)
        .agg(*sum_exprs)
    )


def customer_risk_features(book: Book, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return every customer with their scoring features, which are zero for inactive customers."""
    return with_activity(
        book, sum_events(_build_transaction_events(book.transactions, policy))
    )


def transaction_features(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return expressions for a single transaction's contribution to each customer feature."""
    return {
        "total_txns": lit(1),
        "flagged_txns": col("is_flagged").cast("int"),
        "total_amount": col("amount_cad"),
        "hrc_txn_count": in_high_risk_country(policy).cast("int"),
    }


def with_activity(book: Book, activity: DataFrame) -> DataFrame:
    """Build :func:`customer_risk_features` from per-customer :func:`transaction_features` sums."""
    return (
        book.customers.join(activity, "customer_id", "left")
        .join(
            sum_events(_build_alert_events(book.alerts.filter(is_escalated()))),
            "customer_id",
            "left",
        )
        .withColumns({name: or_zero(name) for name in _FEATURES})
    )


def with_risk_score(features: DataFrame) -> DataFrame:
    """Add the five score components, ``composite_risk_score`` and ``risk_tier``.

    The score is rounded half to even, and tier upper bounds are inclusive. Score and tier are null
    for customers without a recognised rating.
    """
    tier = _tier_from_index(
        ceil(col("composite_risk_score").cast("double") / TIER_WIDTH) - 1
    )
    return (
        _with_score_components(features)
        .withColumn(
            "composite_risk_score", _score_from_tenths(rint(_total_score_tenths()))
        )
        .withColumn("risk_tier", tier)
    )


def customer_risk_scores(book: Book, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return every customer with their features, score components, score (0 to 100) and tier."""
    return with_risk_score(customer_risk_features(book, policy))


def risk_score_breakdown(book: Book, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each customer's dashboard score, with the components in a struct.

    The dashboard uses different rules: unknown ratings default to Low, scores are rounded half up,
    and the tier is based on the unrounded total, with boundary values assigned to the higher tier.
    """
    total_tenths = col("total_tenths")
    tier = _tier_from_index(
        least(floor(total_tenths / (TIER_WIDTH * 10)), lit(len(RISK_TIERS) - 1))
    )
    breakdown = struct(
        col("score_base").alias("base"),
        col("score_pep").alias("pep"),
        _score_from_tenths(floor(_scaled_behaviour_points(scale=10) + 0.5)).alias(
            "behaviour"
        ),
        col("score_jurisdiction").alias("jurisdiction"),
        col("score_escalations").alias("escalations"),
    )
    return (
        _with_score_components(customer_risk_features(book, policy))
        .fillna({"score_base": RATING_POINTS[LOW]})
        .withColumn("total_tenths", _total_score_tenths())
        .select(
            "customer_id",
            _score_from_tenths(floor(total_tenths + 0.5)).alias("composite_risk_score"),
            tier.alias("risk_tier"),
            "flagged_txns",
            "escalations",
            breakdown.alias("score_breakdown"),
        )
    )


def customer_risk_profile(scores: DataFrame) -> DataFrame:
    """Return customer master records with the risk score and its components."""
    return scores.drop(*_FEATURES)


def filter_risk_scores(
    scores: DataFrame,
    tier: str | None = None,
    segment: str | None = None,
    min_score: Number | None = None,
) -> DataFrame:
    """Filter scores by tier, segment and minimum score; None or ``All`` disables a filter."""
    if tier not in (None, ALL):
        scores = scores.filter(col("risk_tier") == tier)
    if segment not in (None, ALL):
        scores = scores.filter(col("segment") == segment)
    if min_score is not None:
        scores = scores.filter(col("composite_risk_score") >= min_score)
    return scores.select(*_LISTING_COLUMNS)


def top_critical_customers(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-scoring customers in the Critical tier."""
    critical = filter_risk_scores(scores, tier=CRITICAL)
    return get_top_rows(critical, [desc("composite_risk_score"), "customer_id"], limit)


def compute_risk_distribution(scores: DataFrame) -> DataFrame:
    """Compute customer count, mean score, mean flags and segment share per tier and segment."""
    segment_size = F.sum("customer_count").over(Window.partitionBy("segment"))
    return (
        scores.groupBy("risk_tier", "segment")
        .agg(
            count("*").alias("customer_count"),
            (F.sum("composite_risk_score").cast("double") / count("*")).alias(
                "avg_score"
            ),
            avg("flagged_txns").alias("avg_flagged"),
        )
        .withColumn("segment_share", col("customer_count") / segment_size)
    )


def compute_risk_tier_share(scores: DataFrame) -> DataFrame:
    """Compute each tier's share of its segment for the stacked bar chart."""
    distribution = compute_risk_distribution(scores)
    return distribution.select(
        "segment", "risk_tier", "customer_count", "segment_share"
    )


def count_customers_by_tier(scores: DataFrame) -> DataFrame:
    """Count the customers in each risk tier."""
    return scores.groupBy("risk_tier").agg(count("*").alias("customer_count"))


def _build_transaction_events(transactions: DataFrame, policy: Policy) -> DataFrame:
    return transactions.select(
        "customer_id",
        col("transaction_date").alias("event_date"),
        *(expr.alias(name) for name, expr in transaction_features(policy).items()),
    )


def _build_alert_events(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "customer_id",
        col("alert_date").alias("event_date"),
        is_escalated().cast("int").alias("escalations"),
    )


def _with_score_components(features: DataFrame) -> DataFrame:
    def capped_points(count_column: str, points: int, cap: int) -> Column:
        return least(col(count_column) * points, lit(cap)).cast("int")

    return features.withColumns(
        {
            "score_base": map_lookup(col("risk_rating"), RATING_POINTS),
            "score_pep": when(col("is_pep"), PEP_POINTS).otherwise(0),
            "score_behaviour": _scaled_behaviour_points(scale=1),
            "score_jurisdiction": capped_points(
                "hrc_txn_count", JURISDICTION_POINTS, JURISDICTION_CAP
            ),
            "score_escalations": capped_points(
                "escalations", ESCALATION_POINTS, ESCALATION_CAP
            ),
        }
    )


def _scaled_behaviour_points(scale: int) -> Column:
    """Return behaviour points times ``scale``. Dividing integers only once keeps halves exact."""
    return (
        col("flagged_txns")
        * (BEHAVIOUR_POINTS * scale)
        / greatest("total_txns", lit(1))
    )


def _total_score_tenths() -> Column:
    """Return the capped, unrounded total in tenths of a point, or null if the base is null."""
    base_tenths = col("score_base") * 10
    extra_tenths = F.expr(
        "score_pep + score_jurisdiction + score_escalations"
    ) * 10 + _scaled_behaviour_points(scale=10)
    # Add the base outside ``least``, which skips nulls and would score an unrated customer 100.
    return base_tenths + least(extra_tenths, MAX_SCORE * 10 - base_tenths)


def _tier_from_index(index: Column) -> Column:
    return get(lit(list(RISK_TIERS)), index.cast("int"))


def _score_from_tenths(tenths: Column) -> Column:
    return (tenths.cast("int") * lit(Decimal("0.1"))).cast(SCORE)
