"""Measure distribution drift from a baseline with the Population Stability Index (PSI).

The baseline's quantiles define the bucket edges, and a value's bucket index is the number of edges
at or below it. Null current values are not bucketed but count towards the total.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    ln,
    posexplode,
    sort_array,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType

from fundsieve.functions.arithmetic import ceil_to_cent, or_zero
from fundsieve.functions.dates import Period, month_start
from fundsieve.plans.buckets import constant_array
from fundsieve.plans.frames import combine_summaries, stack
from fundsieve.plans.joins import statistics_join
from fundsieve.plans.quantiles import (
    QUANTILE,
    compute_exact_quantiles,
    approx_quantile_aggs,
)
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BIGINT, MONEY

# Substitute share for empty buckets, since log(0) is undefined.
EMPTY_BUCKET_SHARE = 0.0001


class Distribution(NamedTuple):
    """A baseline histogram of bucket edges and per-bucket counts. May be empty."""

    edges: Sequence[Decimal] = ()
    counts: Sequence[int] = ()

    def measures(self, column: str) -> list[Column]:
        """Return the aggregates :func:`with_psi` needs to compare ``column`` with this baseline."""
        edges = constant_array([ceil_to_cent(edge) for edge in self.edges], MONEY)
        baseline_counts = constant_array(self.counts, BIGINT).alias("baseline_counts")
        return [
            *_cumulative_count_aggs(column, edges, len(self.edges)),
            baseline_counts,
        ]


def bucket_probabilities(policy: Policy = DEFAULT_POLICY) -> list[Fraction]:
    """Return the quantile probabilities that define the baseline's bucket edges."""
    return [
        Fraction(index, policy.psi_buckets) for index in range(1, policy.psi_buckets)
    ]


def aggregate_buckets(quantiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each group's exact quantiles into bucket ``edges`` and per-bucket ``counts``."""

    def collect_sorted(column: str) -> Column:
        return sort_array(collect_list(column))

    cumulative_counts = array_compact(
        array_append(collect_sorted("rows_below"), F.max("value_count"))
    )
    return (
        quantiles.groupBy(*by)
        .agg(
            collect_sorted("quantile").alias("edges"), cumulative_counts.alias("counts")
        )
        .withColumn("counts", _cumulative_to_bucket_counts(col("counts")))
    )


def compute_exact_distribution(
    df: DataFrame, column: str, policy: Policy = DEFAULT_POLICY
) -> Distribution:
    """Compute the distribution of ``column`` using exact quantiles as bucket edges."""
    quantiles = compute_exact_quantiles(df, column, bucket_probabilities(policy))
    return Distribution(*aggregate_buckets(quantiles).first())


def compute_approx_distribution(
    df: DataFrame, column: str, policy: Policy = DEFAULT_POLICY
) -> Distribution:
    """Compute the distribution of ``column`` with approximate quantile edges and exact counts."""
    edges = tuple(
        df.agg(*approx_quantile_aggs(column, bucket_probabilities(policy))).first()
    )
    if None in edges:
        return Distribution()
    cumulative_counts = df.agg(*Distribution(edges).measures(column))
    return Distribution(
        edges,
        cumulative_counts.select(_cumulative_to_bucket_counts(col("up_to"))).first()[0],
    )


def with_psi(measured: DataFrame) -> DataFrame:
    """Add ``current_counts``, baseline and current shares, and ``psi`` (null with no baseline)."""

    def bucket_shares(counts_column: str, total_column: str) -> Column:
        return transform(
            counts_column,
            lambda n: when(n > 0, n / col(total_column)).otherwise(EMPTY_BUCKET_SHARE),
        )

    def array_sum(values: Column | str, data_type: str) -> Column:
        return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)

    psi_terms = zip_with(
        "baseline_shares", "current_shares", lambda b, c: (c - b) * ln(c / b)
    )
    return (
        measured.withColumn("baseline_count", array_sum("baseline_counts", "bigint"))
        .withColumn("current_counts", _cumulative_to_bucket_counts(col("up_to")))
        .withColumn(
            "baseline_shares", bucket_shares("baseline_counts", "baseline_count")
        )
        .withColumn("current_shares", bucket_shares("current_counts", "rows"))
        .withColumn("psi", array_sum(psi_terms, "double"))
    )


def compute_psi(
    current_df: DataFrame, column: str, baseline: Distribution, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows``, bucket statistics and ``psi`` per group. Empty if the baseline is empty."""
    aggregated = current_df.groupBy(*by).agg(*baseline.measures(column))
    return with_psi(aggregated).filter(lit(bool(baseline.counts)))


def classify_psi(policy: Policy = DEFAULT_POLICY) -> Column:
    """Classify the ``psi`` column as stable, investigate or drift."""
    psi = col("psi")
    return (
        when(psi < policy.psi_investigate, "stable")
        .when(psi < policy.psi_drift, "investigate")
        .otherwise("drift")
        .alias("reading")
    )


def classify_psi_severity(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the alert severity for the ``psi`` column, or null if no alert applies."""
    psi = col("psi")
    return (
        when(psi > policy.psi_critical, "CRITICAL")
        .when(psi >= policy.psi_drift, "WARNING")
        .alias("severity")
    )


def compute_amount_psi(
    batches: DataFrame, baseline: Distribution, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each batch's amount PSI with its classification and severity."""
    batch_psi = compute_psi(batches, "amount_cad", baseline, by=["batch_id"])
    return batch_psi.select(
        "batch_id", "psi", classify_psi(policy), classify_psi_severity(policy)
    )


def psi_buckets(
    batches: DataFrame, baseline: Distribution, edge_type: DecimalType = QUANTILE
) -> DataFrame:
    """Break down amount drift into one row per batch and bucket, including empty buckets."""
    bucket = col("bucket")
    return (
        compute_psi(batches, "amount_cad", baseline, by=["batch_id"])
        .select("*", posexplode("current_counts").alias("bucket", "current_count"))
        .select(
            "batch_id",
            bucket,
            get(constant_array(baseline.edges, edge_type), bucket - 1).alias(
                "lower_edge"
            ),
            get("baseline_counts", bucket).alias("baseline_count"),
            "current_count",
            get("baseline_shares", bucket).alias("baseline_share"),
            get("current_shares", bucket).alias("current_share"),
            col("rows").alias("batch_rows"),
            "psi",
        )
    )


def compute_amount_drift_by_type(
    transactions: DataFrame,
    baseline_period: Period,
    current_period: Period,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each type's monthly amount PSI in ``current_period`` against its own baseline."""
    typed_txns = transactions.filter(isnotnull("transaction_type"))
    baseline_txns = typed_txns.filter(baseline_period.holds("transaction_date"))
    type_keys = ["transaction_type"]
    quantiles = compute_exact_quantiles(
        baseline_txns, "amount_cad", bucket_probabilities(policy), type_keys
    )
    baselines = materialize(
        aggregate_buckets(quantiles, type_keys).select(
            "transaction_type",
            transform("edges", lambda edge: ceil(edge, 2).cast(MONEY)).alias("edges"),
            col("counts").alias("baseline_counts"),
        )
    )
    current_txns = (
        typed_txns.filter(current_period.holds("transaction_date"))
        .withColumn("month", month_start("transaction_date"))
        .transform(statistics_join, baselines.drop("baseline_counts"), type_keys)
    )
    group_keys = ["transaction_type", "month"]
    return (
        current_txns.groupBy(*group_keys)
        .agg(
            *_cumulative_count_aggs("amount_cad", col("edges"), policy.psi_buckets - 1)
        )
        .join(baselines, "transaction_type")
        .transform(with_psi)
        .select(
            *group_keys,
            "baseline_count",
            col("rows").alias("txn_count"),
            "psi",
            classify_psi(policy),
        )
    )


def compute_risk_score_drift(
    scores_before: DataFrame, scores_after: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a one-row summary of risk score drift, or no rows if no customer has a score."""
    score_column = "composite_risk_score"

    def mean_score(alias: str) -> Column:
        return try_divide(F.sum(score_column).cast("double"), count("*")).alias(alias)

    scores = materialize(
        stack(
            scores_before.select(score_column, lit(False).alias("is_later")),
            scores_after.select(score_column, lit(True).alias("is_later")),
        )
    ).dropna()
    baseline_df = scores.filter("NOT is_later")
    current_df = scores.filter("is_later")
    return (
        combine_summaries(
            baseline_df.agg(
                count("*").alias("scored_customers"), mean_score("mean_before")
            ),
            current_df.agg(mean_score("mean_after")),
            compute_psi(
                current_df,
                score_column,
                compute_exact_distribution(baseline_df, score_column, policy),
            ).select("psi"),
        )
        .filter(col("scored_customers") > 0)
        .select("*", classify_psi(policy))
    )


def _cumulative_count_aggs(column: str, edges: Column, edge_count: int) -> list[Column]:
    """Build aggregates for ``rows`` and ``up_to`` (counts below each edge, then all non-nulls)."""
    value = col(column)
    counts_below_edges = [count_if(value < edges[index]) for index in range(edge_count)]
    return [
        count("*").alias("rows"),
        array(*counts_below_edges, count(value)).alias("up_to"),
    ]


def _cumulative_to_bucket_counts(cumulative_counts: Column) -> Column:
    return transform(
        cumulative_counts,
        lambda total, index: total - or_zero(get(cumulative_counts, index - 1)),
    )
