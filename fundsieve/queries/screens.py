"""Filter, pagination and lookup queries for the analyst UI."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundsieve.operators import lookup, paging, risk
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


def filter_transactions(
    spark: SparkSession,
    data_dir: str,
    flagged_only: bool = False,
    min_amount: Decimal | None = None,
    transaction_type: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    risk_tier: str | None = None,
    page: int | None = None,
    size: int = paging.TRANSACTION_PAGE_SIZE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Filter transactions by flag, amount, type, date range and customer risk tier.

    Omitted filters are not applied. If ``page`` is set, return only that page, with its totals.
    """
    warehouse = Warehouse(spark, data_dir)
    filtered_df = lookup.filter_transactions(
        warehouse.transactions,
        flagged_only=flagged_only,
        min_amount=min_amount,
        transaction_type=transaction_type,
        date_from=date_from,
        date_to=date_to,
        risk_tier=risk_tier,
        scores=risk.customer_risk_scores(warehouse.book, policy) if risk_tier else None,
    )
    return (
        filtered_df
        if page is None
        else paging.transaction_page(filtered_df, page, size, policy)
    )


@shown_by("row_no")
def transaction_page_reply(
    spark: SparkSession,
    data_dir: str,
    page: int = 0,
    size: int = paging.TRANSACTION_PAGE_SIZE,
    flagged_only: bool = False,
    min_amount: Decimal | None = None,
    transaction_type: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one page of transactions with its totals. Omitted filters are not applied."""
    filters = (flagged_only, min_amount, transaction_type)
    return filter_transactions(
        spark, data_dir, *filters, page=page, size=size, policy=policy
    )


def page_transactions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the requested page of transactions for each screen request."""
    warehouse = Warehouse(spark, data_dir)
    return paging.page_transactions(
        warehouse.transactions, warehouse.table("screen_requests"), policy
    )


def transaction_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity, matching row count and page count of each screen request."""
    warehouse = Warehouse(spark, data_dir)
    return paging.transaction_page_info(
        warehouse.transactions, warehouse.table("screen_requests")
    )


def page_alerts(
    spark: SparkSession,
    data_dir: str,
    status: str | None = None,
    flag_reason: str | None = None,
    size: int = paging.ALERT_PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Filter and paginate the alert queue, returning all pages unless ``page`` is set."""
    alerts_df = Warehouse(spark, data_dir).alerts
    if page is None:
        return paging.page_alerts(alerts_df, status, flag_reason, size)
    return paging.alert_page(alerts_df, status, flag_reason, page, size)


def transaction_detail(
    spark: SparkSession,
    data_dir: str,
    transaction_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one transaction, or all with an open alert, including a high-risk country flag."""
    warehouse = Warehouse(spark, data_dir)
    transactions_df = warehouse.transactions
    if transaction_id is None:
        transactions_df = lookup.transactions_under_review(
            transactions_df, warehouse.alerts
        )
    return lookup.transaction_detail(transactions_df, transaction_id, policy)


def customer_lookup(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Return the master record for one customer, or for all with an open alert."""
    warehouse = Warehouse(spark, data_dir)
    if customer_id is None:
        return lookup.customers_under_review(warehouse.customers, warehouse.alerts)
    return lookup.customer_lookup(warehouse.customers, customer_id)


def transaction_monitor_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with a currency-formatted amount and colour class for display."""
    return lookup.transaction_monitor_view(Warehouse(spark, data_dir).transactions)
