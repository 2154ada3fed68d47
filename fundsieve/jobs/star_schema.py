"""Reporting star schema: a customer dimension (SCD Type 2 on risk tier) and transaction facts."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from fundsieve.errors import VerificationError
from fundsieve.functions.arithmetic import null_to_false, or_zero
from fundsieve.functions.dates import date_literal
from fundsieve.functions.rules import is_escalated
from fundsieve.operators.risk_history import tier_versions
from fundsieve.plans.frames import create_local_df, row_count, combine_summaries, stack
from fundsieve.plans.joins import hot_keys, lookup_join
from fundsieve.plans.scratch import materialize, materialize_for_join
from fundsieve.plans.sizes import is_broadcastable
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BIGINT, TEXT, TRANSACTIONS, record
from fundsieve.sources.outputs import publish, publish_manifest, read_published_tables
from fundsieve.sources.warehouse import Book

_LINEAGE_SCHEMA = record(table=TEXT, source=TEXT, rows_read=BIGINT, rows_written=BIGINT)
_INPUTS = ("bank_customers", "bank_transactions", "aml_alerts")
_SOURCES = {
    "dim_customer": _INPUTS,
    "fact_transaction": ("bank_transactions", "aml_alerts", "dim_customer"),
}
_ID, _CUSTOMER, *_DETAILS = TRANSACTIONS.names
_VALIDITY_COLUMNS = ("tier_since", "tier_until")

# Aggregate values for a transaction with no duplicates and no alerts.
_DEFAULT_AGGREGATES = {"source_rows": 1, "alert_count": 0, "escalated": False}


class StarSchema(NamedTuple):
    """Output tables of a completed build. ``lineage`` has one row per (table, source) pair."""

    dim_customer: DataFrame
    fact_transaction: DataFrame
    lineage: DataFrame


def build_star_schema(
    base_tables: Book, folder: str, year: int, policy: Policy = DEFAULT_POLICY
) -> StarSchema:
    """Build the star schema in ``folder``, with risk tiers as of each month start in ``year``.

    The written tables are reconciled before they atomically replace the previous build.
    """
    spark = base_tables.customers.sparkSession
    month_starts = [date(year, month, 1) for month in range(1, 13)]
    versions = publish(
        tier_versions(base_tables, month_starts, policy), f"{folder}/dim_customer"
    )
    facts = publish(
        build_transaction_facts(base_tables, versions), f"{folder}/fact_transaction"
    )
    row_counts = _reconcile_row_counts(base_tables, versions, facts, month_starts[0])
    lineage = [
        (table, source, row_counts[source], row_counts[table])
        for table, sources in _SOURCES.items()
        for source in sources
    ]
    publish(
        create_local_df(spark, lineage, _LINEAGE_SCHEMA).coalesce(1),
        f"{folder}/lineage",
    )
    publish_manifest(spark, folder, StarSchema._fields, year=year)
    return load_last_star_schema(spark, folder)


def load_last_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Load the tables published by the last completed build."""
    return StarSchema(*read_published_tables(spark, folder, StarSchema._fields))


def build_transaction_facts(base_tables: Book, versions: DataFrame) -> DataFrame:
    """Return one row per transaction id, with alert aggregates and point-in-time customer data.

    Deduplication keeps the row that sorts first by the remaining columns. ``source_rows`` is the
    number of input rows with that id.
    """
    alerts = base_tables.alerts.groupBy(_ID).agg(
        count("*").alias("alert_count"), bool_or(is_escalated()).alias("escalated")
    )
    # Shuffle full rows only once: by id if the customer history is broadcastable, else by customer.
    if is_broadcastable(_collect_customer_versions(versions)):
        deduplicated = _deduplicate_by_id(base_tables.transactions).join(
            alerts, _ID, "left"
        )
        facts = _join_customer_version(deduplicated, versions, base_tables.transactions)
    else:
        facts = _build_facts_by_customer(base_tables.transactions, alerts, versions)
    dimension_cols = ("segment", "risk_tier", "tier_since")
    return facts.fillna(_DEFAULT_AGGREGATES).select(
        *TRANSACTIONS.names, *_DEFAULT_AGGREGATES, *dimension_cols
    )


def _build_facts_by_customer(
    transactions: DataFrame, alerts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build fact rows, sharing one shuffle between deduplication and the customer version join.

    Rows with a hot or null customer key are distributed by transaction id to avoid skew. There are
    few hot customers at any data volume, so their history can be broadcast.
    """
    rows = transactions.withColumn("source_rows", lit(1))
    if hot_ids := hot_keys(transactions, _ID):
        has_hot_id = _is_null_or_in(_ID, hot_ids)
        rows = stack(
            rows.filter(~has_hot_id),
            materialize(_deduplicate_by_id(rows.filter(has_hot_id))),
        )
    rows = stack(
        rows.select(*TRANSACTIONS.names), materialize(_aggregate_id_stats(rows, alerts))
    )

    is_skewed = _is_null_or_in(_CUSTOMER, hot_keys(transactions, _CUSTOMER))
    skewed = rows.filter(is_skewed)
    non_skewed = rows.filter(~is_skewed).repartition(_CUSTOMER)
    join_condition = (col(_CUSTOMER) == col("owner")) & _is_effective(
        *map(col, _VALIDITY_COLUMNS)
    )
    return stack(
        _select_first_rows(non_skewed).join(
            versions.withColumnRenamed(_CUSTOMER, "owner"), join_condition, "left"
        ),
        _join_customer_version(
            _select_first_rows(skewed),
            materialize_for_join(versions.filter(is_skewed)),
            transactions,
        ),
    )


def _aggregate_id_stats(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return stats rows for duplicated or alerted ids, for each customer the id appears under.

    The ``note`` struct holds the aggregates. Duplicates sort by customer first, so the row to keep
    belongs to the customer with ``rank`` 1.
    """
    rank_window = Window.partitionBy(_ID).orderBy(_CUSTOMER)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("source_rows").over(unbounded_window)
    rank = F.rank().over(rank_window)
    return (
        rows.select(_ID, _CUSTOMER, total.alias("source_rows"), rank.alias("rank"))
        .join(alerts, _ID, "left")
        .filter("source_rows > 1 OR alert_count > 0")
        .select(_ID, _CUSTOMER, struct("rank", *_DEFAULT_AGGREGATES).alias("note"))
    )


def _select_first_rows(rows_and_stats: DataFrame) -> DataFrame:
    """Return the first row per id with its aggregates, which are null if it has no stats row."""
    stats_first_window = Window.partitionBy(_CUSTOMER, _ID).orderBy(
        asc_nulls_last("note"), *_DETAILS
    )
    row_number = F.row_number().over(stats_first_window)
    previous_stats = lag("note").over(stats_first_window)
    return (
        rows_and_stats.withColumns({"place": row_number, "noted": previous_stats})
        .filter("note IS NULL AND (place = 1 OR noted.rank = 1)")
        .select(*TRANSACTIONS.names, *(f"noted.{name}" for name in _DEFAULT_AGGREGATES))
    )


def _deduplicate_by_id(transactions: DataFrame) -> DataFrame:
    first_row = F.min(struct(_CUSTOMER, *_DETAILS))
    return (
        transactions.groupBy(_ID)
        .agg(first_row.alias("first"), count("*").alias("source_rows"))
        .select(_ID, "first.*", "source_rows")
    )


def _join_customer_version(
    facts: DataFrame, versions: DataFrame, keys_like: DataFrame
) -> DataFrame:
    joined = lookup_join(
        facts, _collect_customer_versions(versions), _CUSTOMER, keys_like=keys_like
    )
    effective_versions = F.filter(
        "versions",
        lambda version: _is_effective(*map(version.getField, _VALIDITY_COLUMNS)),
    )
    return joined.withColumn("version", get(effective_versions, 0)).select(
        *facts.columns, "version.*"
    )


def _collect_customer_versions(versions: DataFrame) -> DataFrame:
    version = struct("segment", "risk_tier", *_VALIDITY_COLUMNS)
    return versions.groupBy(_CUSTOMER).agg(collect_list(version).alias("versions"))


def _is_effective(valid_from: Column, valid_to: Column) -> Column:
    transaction_date = col("transaction_date")
    return (valid_from <= transaction_date) & ~null_to_false(
        valid_to <= transaction_date
    )


def _is_null_or_in(key: str, values: list) -> Column:
    return isnull(key) | col(key).isin([value for value in values if value is not None])


def _reconcile_row_counts(
    base_tables: Book, versions: DataFrame, facts: DataFrame, first_day: date
) -> Row:
    """Return input and output row counts, raising ``VerificationError`` unless they reconcile."""
    history_window = Window.partitionBy("customer_id").orderBy("tier_since")
    valid_from = col("tier_since")
    valid_to = col("tier_until")
    is_valid_range = valid_from.eqNullSafe(
        coalesce(lag(valid_to).over(history_window), date_literal(first_day))
    )
    is_valid_range &= valid_to.eqNullSafe(
        lead(valid_from).over(history_window)
    ) & ~null_to_false(valid_to <= valid_from)
    counts = combine_summaries(
        *map(row_count, base_tables, _INPUTS),
        versions.withColumn("fits", is_valid_range).agg(
            count("*").alias("dim_customer"),
            count_if(valid_to.isNull()).alias("current_versions"),
            count_if("fits").alias("fitting_versions"),
        ),
        facts.agg(
            count("*").alias("fact_transaction"),
            count_distinct("transaction_id").alias("fact_ids"),
            or_zero(F.sum("source_rows")).alias("source_rows"),
        ),
    ).first()
    count_checks = {
        "fitting_versions": "dim_customer",
        "current_versions": "bank_customers",
        "fact_ids": "fact_transaction",
        "source_rows": "bank_transactions",
    }
    for metric, table in count_checks.items():
        if counts[metric] != counts[table]:
            raise VerificationError(
                f"{counts[metric]} {metric} for {counts[table]} rows of {table}"
            )
    return counts
