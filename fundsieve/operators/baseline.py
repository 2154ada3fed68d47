"""Profile known-good transactions as the baseline for detecting drift in later batches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType

from fundsieve.operators.stability import (
    Distribution,
    bucket_probabilities,
    aggregate_buckets,
)
from fundsieve.plans.frames import materialize_locally, combine_summaries
from fundsieve.plans.ordering import get_top_rows
from fundsieve.plans.quantiles import QUANTILE, log_band_index, compute_exact_quantiles
from fundsieve.policy import DEFAULT_POLICY, Number, Policy
from fundsieve.schemas import BIGINT, DOUBLE, MONEY_TOTAL, TIMESTAMP, record
from fundsieve.vocabulary import HIGH_RISK_JURISDICTION, STRUCTURING

SAMPLE_ROWS = 500

_PERCENTILES = (50, 95, 99)

# The exact counts and sum behind the metrics, and each metric's (numerator, denominator) pair.
TOTALS_SCHEMA = record(
    n_records=BIGINT,
    amount_count=BIGINT,
    amount_total=MONEY_TOTAL,
    flag_known=BIGINT,
    flagged=BIGINT,
    structuring=BIGINT,
    high_risk=BIGINT,
)
RATIOS = {
    "amount_mean": ("amount_total", "amount_count"),
    "flag_rate": ("flagged", "flag_known"),
    "structuring_rate": ("structuring", "n_records"),
    "hrc_rate": ("high_risk", "n_records"),
}

PROFILE_METRICS = (
    "amount_mean",
    "amount_std",
    "amount_p50",
    "amount_p95",
    "amount_p99",
    "flag_rate",
    "structuring_rate",
    "hrc_rate",
)

PROFILE_SCHEMA = record(
    *TOTALS_SCHEMA,
    **dict.fromkeys(PROFILE_METRICS, DOUBLE),
    edges=ArrayType(QUANTILE),
    counts=ArrayType(BIGINT),
    computed_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Baseline:
    """A small set of profile statistics used as the reference for drift detection."""

    totals: Mapping[str, Number | None]
    amounts: Distribution = Distribution()
    computed_at: datetime | None = None

    @classmethod
    def from_profile(cls, profile: DataFrame) -> Baseline:
        """Build a baseline from a newly computed or stored profile."""
        row = profile.first()
        totals = {name: row[name] for name in TOTALS_SCHEMA.names}
        return cls(
            totals, Distribution(row["edges"], row["counts"]), row["computed_at"]
        )

    @classmethod
    def of_metrics(cls, transactions: DataFrame) -> Baseline:
        """Build a baseline in a single scan, without an amount distribution."""
        return cls(transactions.agg(*metric_totals()).first().asDict())


NO_BASELINE = Baseline(dict.fromkeys(TOTALS_SCHEMA.names))


def metric_totals() -> list[Column]:
    """Return the aggregate expressions for the columns of ``TOTALS_SCHEMA``."""
    reason = col("flag_reason")
    return [
        F.count("*").alias("n_records"),
        F.count("amount_cad").alias("amount_count"),
        F.sum("amount_cad").alias("amount_total"),
        F.count("is_flagged").alias("flag_known"),
        count_if("is_flagged").alias("flagged"),
        count_if(reason == STRUCTURING).alias("structuring"),
        count_if(reason == HIGH_RISK_JURISDICTION).alias("high_risk"),
    ]


def amount_sample(transactions: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Return a small, deterministic sample: the first non-null amounts by transaction id."""
    amounts = transactions.filter(isnotnull("amount_cad")).select(
        "transaction_id", "amount_cad"
    )
    return get_top_rows(amounts, amounts.columns, sample_size)


def compute_baseline(
    transactions: DataFrame, computed_at: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Profile all transactions in two scans, returning one row with the ``PROFILE_SCHEMA`` columns."""
    bucket_edges = bucket_probabilities(policy)
    percentiles = [Fraction(percentile, 100) for percentile in _PERCENTILES]
    by_band = transactions.groupBy(log_band_index("amount_cad").alias("band"))
    bands = materialize_locally(
        by_band.agg(*metric_totals(), var_pop("amount_cad").alias("variance"))
    )
    sizes = bands.select("band", col("amount_count").alias("rows")).filter("rows > 0")
    quantiles = materialize_locally(
        compute_exact_quantiles(
            transactions, "amount_cad", [*percentiles, *bucket_edges], bands=sizes
        )
    )
    slot = col("slot")
    quantile = col("quantile").cast("double")
    summaries = [
        _pool_band_stats(bands),
        quantiles.agg(
            *(
                F.max(when(slot == index, quantile)).alias(f"amount_p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            )
        ),
        aggregate_buckets(quantiles.filter(slot >= len(percentiles))),
    ]
    ratios = {
        name: try_divide(col(numerator).cast("double"), denominator)
        for name, (numerator, denominator) in RATIOS.items()
    }
    profile = combine_summaries(*summaries).withColumns(
        {**ratios, "computed_at": lit(computed_at)}
    )
    return profile.select(*PROFILE_SCHEMA.names)


def _pool_band_stats(bands: DataFrame) -> DataFrame:
    """Sum the ``TOTALS_SCHEMA`` columns and derive ``amount_std`` from within- and between-band variance."""
    count = col("amount_count")
    total = col("amount_total")
    global_window = Window.partitionBy()
    mean = try_divide(
        F.sum(total).over(global_window).cast("double"),
        F.sum(count).over(global_window),
    )
    deviation = try_divide(total.cast("double"), count) - mean
    count_columns = [name for name in TOTALS_SCHEMA.names if name != "amount_total"]
    return bands.withColumn(
        "squares", count * (col("variance") + deviation * deviation)
    ).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        F.sum(total).cast(MONEY_TOTAL).alias("amount_total"),
        sqrt(try_divide(F.sum("squares"), F.sum(count) - 1)).alias("amount_std"),
    )
