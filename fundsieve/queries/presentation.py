"""Display ordering and assertions for query results in the CLI."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from fundsieve.plans.frames import materialize_locally
from fundsieve.plans.ordering import parse_sort_keys

Query = TypeVar("Query", bound=Callable[..., DataFrame])


def shown_by(*sort_keys: str) -> Callable[[Query], Query]:
    """Attach sort keys to a query. They apply only for display, so jobs avoid the sort cost."""

    def decorator(query: Query) -> Query:
        query.shown_by = sort_keys
        return query

    return decorator


def sort_for_display(
    query: Callable[..., DataFrame], result_df: DataFrame
) -> DataFrame:
    """Sort the result by the query's ``shown_by`` keys, defaulting to the first two columns."""
    return result_df.orderBy(
        *parse_sort_keys(getattr(query, "shown_by", result_df.columns[:2]))
    )


def with_assertions(*assertions: str) -> Callable[[Query], Query]:
    """Declare the boolean columns that must be true in a query's one-row result for it to pass."""

    def decorator(query: Query) -> Query:
        query.assertions = assertions
        return query

    return decorator


def evaluate_assertions(
    query: Callable[..., DataFrame], result_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the query result and the names of any failed assertions."""
    if not hasattr(query, "assertions"):
        return result_df, []
    result_df = materialize_locally(result_df)
    result_row = result_df.first()
    return result_df, [name for name in query.assertions if not result_row[name]]
