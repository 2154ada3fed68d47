"""Pagination for alerts and transactions, at a cost independent of the page offset."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from fundsieve.functions.arithmetic import null_to_false, or_zero
from fundsieve.operators.lookup import mark_high_risk
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import create_single_row_df
from fundsieve.plans.ordering import number_rows, get_top_rows
from fundsieve.plans.range_counts import RangeCounter
from fundsieve.plans.range_pages import in_slices, paginate_ranges
from fundsieve.plans.slices import get_sorted_page
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BIGINT, TRANSACTIONS
from fundsieve.vocabulary import ALL

TRANSACTION_PAGE_SIZE = 25
ALERT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100

# For offsets below this limit, a single page is fetched with a per-partition top-N.
_SHALLOW_PAGING_MAX_ROWS = 10_000

# Equality keys for matching requests to rows, and a null-date sentinel that sorts before any date.
_SCOPE_KEYS = ("wanted_type", "flagged_only")
_NULL_DAY_SENTINEL = -(2**32)


def filter_alerts(
    alerts: DataFrame, status: str | None = None, flag_reason: str | None = None
) -> DataFrame:
    """Filter alerts by status and flag reason; None disables a filter."""
    if status is not None:
        alerts = alerts.filter(col("status") == status)
    if flag_reason is not None:
        alerts = alerts.filter(col("flag_reason") == flag_reason)
    return alerts


def page_alerts(
    alerts: DataFrame,
    status: str | None = None,
    flag_reason: str | None = None,
    size: int = ALERT_PAGE_SIZE,
) -> DataFrame:
    """Paginate the filtered alerts by alert id; ``page_no`` is 0-based and ``row_no`` 1-based."""
    size = _validate_page_size(size)
    index = col("position") - 1
    return number_rows(
        filter_alerts(alerts, status, flag_reason), ["alert_id"], "position"
    ).select(
        floor(index / size).alias("page_no"),
        (index % size + 1).cast("int").alias("row_no"),
        *alerts.columns,
    )


def alert_page(
    alerts: DataFrame,
    status: str | None = None,
    flag_reason: str | None = None,
    page: int = 0,
    size: int = ALERT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the filtered alerts, sorted by alert id."""
    filtered = filter_alerts(alerts, status, flag_reason)
    return _fetch_page(filtered, ["alert_id"], page, _validate_page_size(size)).drop(
        "row_no"
    )


def transaction_page(
    transactions: DataFrame,
    page: int = 0,
    size: int = TRANSACTION_PAGE_SIZE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one sorted page of the (usually pre-filtered) transactions with pagination metadata.

    Each row has ``page_no``, ``page_size``, ``total``, ``total_pages`` and its ``row_no`` across
    all matches. An empty page is returned as a single row with only the first four populated.
    """
    size = _validate_page_size(size)
    page_rows = mark_high_risk(
        _fetch_page(transactions, TRANSACTIONS.names, page, size), policy
    )
    total = transactions.count()
    if total <= page * size:
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in page_rows.schema
        }
        page_rows = create_single_row_df(transactions.sparkSession, **null_columns)
    return page_rows.select(
        lit(page).alias("page_no"),
        lit(size).alias("page_size"),
        lit(total).cast(BIGINT).alias("total"),
        lit(-(-total // size)).cast(BIGINT).alias("total_pages"),
        "*",
    )


def transaction_page_info(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the validity, match count and page count of each page request.

    All requests share one scan, which counts rows by type, flag, date and amount bucket.
    """
    requests = _normalise_requests(requests)
    counter = RangeCounter(requests.filter("accepted").select("min_amount"))
    bucket_counts = (
        counter.graded(transactions, "amount_cad", "grade")
        .groupBy("transaction_type", "is_flagged", "transaction_date", "grade")
        .agg(count("*").alias("rows"))
    )
    total = when(col("accepted"), col("matches"))
    return counter.count(
        _explode_filter_scopes(bucket_counts),
        _with_filter_ranges(requests, counter),
        _SCOPE_KEYS,
    ).select(
        "request_id",
        "accepted",
        "page_no",
        "page_size",
        total.alias("total"),
        ceil(try_divide(total, "page_size")).alias("total_pages"),
    )


def page_transactions(
    transactions: DataFrame, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fetch the page for each valid request; ``row_no`` is numbered across all of its matches.

    All requests share one sample of the ids, one scan to count rows and one scan to fetch them.
    """
    valid_requests = _normalise_requests(requests).filter("accepted")
    counter, sliced_transactions = run_together(
        transactions.sparkSession,
        partial(RangeCounter, valid_requests.select("min_amount")),
        partial(in_slices, transactions.select(*TRANSACTIONS.names), "transaction_id"),
    )
    ranges = _with_filter_ranges(valid_requests, counter).selectExpr(
        "request_id AS range_id",
        *_SCOPE_KEYS,
        "first_day",
        "last_day",
        "min_grade",
        "bigint(page_no) * page_size AS skipped",
        "page_size AS size",
    )
    scoped_transactions = _explode_filter_scopes(
        counter.graded(sliced_transactions, "amount_cad", "grade")
    )
    pages = paginate_ranges(
        scoped_transactions, ranges, counter, _SCOPE_KEYS, TRANSACTIONS.names
    )
    return mark_high_risk(pages.withColumnRenamed("range_id", "request_id"), policy)


def _validate_page_size(size: int) -> int:
    if size < 1:
        raise ValueError(f"a page holds at least one row, not {size}")
    return min(size, MAX_PAGE_SIZE)


def _fetch_page(
    df: DataFrame, order_by: Sequence[str], page: int, size: int
) -> DataFrame:
    if page < 0:
        raise ValueError(f"pages count from 0, not from {page}")
    offset, row_no = page * size, col("row_no")
    if offset < _SHALLOW_PAGING_MAX_ROWS:
        top_rows = get_top_rows(df, order_by, offset + size)
        return top_rows.filter(row_no > offset).withColumn(
            "row_no", row_no.cast(BIGINT)
        )
    return get_sorted_page(df, order_by, offset, size).orderBy(row_no)


def _normalise_requests(requests: DataFrame) -> DataFrame:
    """Fill in defaults, cap the page size and mark valid requests as ``accepted``."""
    page_no = or_zero("page_no")
    page_size = least(
        coalesce("page_size", lit(TRANSACTION_PAGE_SIZE)), lit(MAX_PAGE_SIZE)
    )
    return requests.select(
        "request_id",
        ((page_no >= 0) & (page_size >= 1)).alias("accepted"),
        page_no.alias("page_no"),
        page_size.alias("page_size"),
        null_to_false("flagged_only").alias("flagged_only"),
        coalesce("transaction_type", lit(ALL)).alias("wanted_type"),
        "min_amount",
        "date_from",
        "date_to",
    )


def _with_filter_ranges(requests: DataFrame, counter: RangeCounter) -> DataFrame:
    """Add the day range and minimum amount bucket. Either date filter excludes null dates."""
    default_first_day = when(isnull("date_to"), _NULL_DAY_SENTINEL).otherwise(
        _NULL_DAY_SENTINEL + 1
    )
    return counter.graded(requests, "min_amount", "min_grade").withColumns(
        {
            "first_day": coalesce(unix_date("date_from"), default_first_day),
            "last_day": coalesce(unix_date("date_to"), lit(-_NULL_DAY_SENTINEL)),
        }
    )


def _explode_filter_scopes(df: DataFrame) -> DataFrame:
    """Add ``day`` and explode each row into one per matching type and flag filter combination."""
    type_filters = array_distinct(
        array(lit(ALL), coalesce("transaction_type", lit(ALL)))
    )
    flag_filters = array_distinct(array(lit(False), null_to_false("is_flagged")))
    return (
        df.withColumn(
            "day", coalesce(unix_date("transaction_date"), lit(_NULL_DAY_SENTINEL))
        )
        .withColumn("wanted_type", explode(type_filters))
        .withColumn("flagged_only", explode(flag_filters))
    )
