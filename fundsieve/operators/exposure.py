"""Exposure metrics for jurisdictions and politically exposed persons (PEPs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    rank,
    row_number,
    when,
    xxhash64,
)

from fundsieve.functions.arithmetic import mean_amount, or_zero, percent
from fundsieve.functions.dates import month_start
from fundsieve.functions.rules import in_high_risk_country, rule_high_risk_country
from fundsieve.operators.velocity import with_customer_and_date
from fundsieve.plans.joins import hot_keys, prefilter_by_keys, partitioned_aggregate
from fundsieve.plans.scratch import materialize_for_join
from fundsieve.plans.sizes import estimate_partitions_for_tables
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL

_CUBE_DIMENSIONS = ("month", "segment", "counterparty_country")

# Sketches of 2**16 registers have a standard error of 0.4 percent.
_SKETCH_LOG_SIZE = 16


def jurisdiction_exposure(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate transaction count, amounts and flag rate by counterparty country."""
    flagged_count = count_if("is_flagged")
    return (
        transactions.filter(isnotnull("counterparty_country"))
        .groupBy("counterparty_country")
        .agg(
            count("*").alias("txn_count"),
            or_zero(F.sum("amount_cad")).alias("total_cad"),
            mean_amount().alias("avg_amount"),
            flagged_count.alias("flagged"),
            in_high_risk_country(policy).alias("is_high_risk"),
            percent(flagged_count, count("*")).alias("flag_rate_pct"),
        )
    )


def high_risk_jurisdiction(
    transactions: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate large transactions by customer and high-risk country, with unflagged counts."""
    exposure = (
        transactions.filter(rule_high_risk_country(policy))
        .groupBy("customer_id", "counterparty_country")
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount_cad").alias("total_exposure_cad"),
            F.max("amount_cad").alias("largest_single_txn"),
            count_if("is_flagged").alias("already_flagged"),
            count_if(~col("is_flagged")).alias("unflagged_exposure"),
        )
    )
    return customers.select("customer_id", "risk_rating", "is_pep").join(
        exposure, "customer_id"
    )


def pep_exposure(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise transaction activity per PEP customer for enhanced due diligence."""
    profile_columns = ("customer_id", "segment", "country_of_origin", "risk_rating")
    peps = materialize_for_join(customers.filter("is_pep").select(*profile_columns))
    prefiltered = prefilter_by_keys(transactions, peps.select("customer_id"))
    activity = prefiltered.groupBy("customer_id").agg(
        count("*").alias("total_transactions"),
        F.sum("amount_cad").alias("total_volume_cad"),
        mean_amount().alias("avg_transaction_cad"),
        count_if("is_flagged").alias("flagged_count"),
        F.max("amount_cad").alias("largest_single_txn"),
        count_distinct("counterparty_country").alias("distinct_countries"),
    )
    return peps.join(activity, "customer_id")


def approx_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per country and month; a null ``month`` marks a country total.

    Only HyperLogLog sketches are shuffled. Country totals are the union of the monthly sketches.
    """
    # Sketches ignore empty strings, so hash the ids to ensure that all of them are counted.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LOG_SIZE)
    # An unmerged sketch's estimate depends on input order. A self-union makes it use only the
    # registers, so the estimate is unaffected by row order or duplicates.
    merged_sketch = hll_union(hll_union_agg("customers"), hll_union_agg("customers"))
    country_col = "counterparty_country"
    return (
        transactions.filter(isnotnull(country_col))
        .transform(with_customer_and_date)
        .groupBy(country_col, month_start("transaction_date"))
        .agg(count("*").alias("rows"), customer_sketch.alias("customers"))
        .groupingSets([[country_col, "month"], [country_col]], country_col, "month")
        .agg(
            F.sum("rows").alias("txn_count"),
            hll_sketch_estimate(merged_sketch).alias("customer_estimate"),
        )
    )


def exposure_cube(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of volume, flags and exact distinct customers by month, segment and country.

    ``summed_over`` is a bitmask of the rolled-up dimensions: 4 = month, 2 = segment, 1 = country.

    A distinct count inside a cube would shuffle every row eight times. A customer has only one
    segment, so marking one row per customer, per (customer, month) and per (customer, country)
    turns each distinct count into a sum, and the cube runs on small pre-aggregated totals. The
    partition count scales with table size to keep the data per task bounded.
    """
    has_customer_id = isnotnull("customer_id")
    month_window = Window.partitionBy("customer_id").orderBy("month")
    country_window = Window.partitionBy("customer_id").orderBy("counterparty_country")
    facts = transactions.select(
        "customer_id",
        month_start("transaction_date"),
        "counterparty_country",
        lit(1).alias("txn_count"),
        col("amount_cad").alias("total_amount"),
        when(col("is_flagged"), 1).otherwise(0).alias("flagged_count"),
    )
    group_keys = ["customer_id", "month", "counterparty_country"]
    skewed_keys = hot_keys(transactions, "customer_id")
    num_partitions = estimate_partitions_for_tables(transactions, customers)
    segments = customers.select("customer_id", "segment").repartition(
        num_partitions, "customer_id"
    )
    pre_aggregated = (
        partitioned_aggregate(
            facts, group_keys, _cube_aggregates(), skewed_keys, num_partitions
        )
        .withColumns(
            {
                "first_overall": row_number().over(month_window) == 1,
                "first_in_month": row_number().over(month_window)
                == rank().over(month_window),
                "first_in_country": row_number().over(country_window)
                == rank().over(country_window),
            }
        )
        .join(segments.hint("shuffle_hash"), "customer_id", "left")
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *_cube_aggregates(),
            count_if(has_customer_id).alias("in_cell"),
            count_if(has_customer_id & col("first_in_month")).alias("in_month"),
            count_if(has_customer_id & col("first_in_country")).alias("in_country"),
            count_if(has_customer_id & col("first_overall")).alias("overall"),
        )
    )
    grouped_by_month = grouping("month") == 0
    grouped_by_country = grouping("counterparty_country") == 0
    customer_count = (
        when(grouped_by_month & grouped_by_country, F.sum("in_cell"))
        .when(grouped_by_month, F.sum("in_month"))
        .when(grouped_by_country, F.sum("in_country"))
        .otherwise(F.sum("overall"))
    )
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        *_cube_aggregates(),
        customer_count.alias("customer_count"),
        grouping_id().cast("int").alias("summed_over"),
    )
    return cube.select("summed_over", *cube.columns[:-1])


def _cube_aggregates() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.sum("flagged_count").alias("flagged_count"),
    ]
