"""Build the version history (SCD Type 2) of each alert.

Updates can be heavily skewed towards one alert, so no window runs over all of an alert's events.
Events are range-partitioned by alert and time, and windows run within each range. The few alerts
that span several ranges are joined with summaries of their other ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fundsieve.functions.arithmetic import or_zero
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import broadcast_if_small
from fundsieve.plans.scratch import materialize

_TRACKED_COLUMNS = ("status", "assigned_to")
_FORWARD_FILL_COLUMNS = ("transaction_id", *_TRACKED_COLUMNS)
_ORDER_COLUMNS = ("changed_at", "update_id")
_RANGE_KEYS = ("alert_id", "part")


def alert_versions(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each alert's status and assignee history; ``updates`` must be deduplicated.

    Version 0 is the stored alert. Updates are applied in order of time, then id, and one that
    changes either value starts a new version. The latest version has a null ``valid_to``.
    """
    events = stack(
        alerts.select("alert_id", *_FORWARD_FILL_COLUMNS),
        updates.select("alert_id", *_ORDER_COLUMNS, *_TRACKED_COLUMNS),
    )
    partitioned_events = materialize(
        events.repartitionByRange("alert_id", *_ORDER_COLUMNS).withColumn(
            "part", spark_partition_id()
        )
    )
    return _assign_versions(materialize(_drop_noop_updates(partitioned_events)))


def _drop_noop_updates(events: DataFrame) -> DataFrame:
    """Forward-fill values, keeping only the stored alerts and the updates that change them."""
    earlier_events = _within_range_window().rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = _cross_range_window().rowsBetween(Window.unboundedPreceding, -1)

    def last_non_null(name: str) -> Column:
        return F.max(when(isnotnull(name), struct(*_ORDER_COLUMNS, name)))[name]

    def previous_value(name: str) -> Column:
        return coalesce(
            last(name, ignorenulls=True).over(earlier_events), f"carried_{name}"
        )

    enriched_events = _with_cross_range_context(
        events,
        {name: last_non_null(name) for name in _FORWARD_FILL_COLUMNS},
        {
            f"carried_{n}": last(n, ignorenulls=True).over(earlier_ranges)
            for n in _FORWARD_FILL_COLUMNS
        },
    )
    old_values = array(*map(previous_value, _TRACKED_COLUMNS))
    filled_columns = {
        name: coalesce(name, previous_value(name)) for name in _FORWARD_FILL_COLUMNS
    }
    return (
        enriched_events.withColumns({**filled_columns, "old": old_values})
        .filter(isnotnull("transaction_id"))
        .filter(isnull("update_id") | (col("old") != array(*_TRACKED_COLUMNS)))
        .select(events.columns)
    )


def _assign_versions(changes: DataFrame) -> DataFrame:
    enriched_changes = _with_cross_range_context(
        changes,
        {"versions": count("*"), "begins": F.min("changed_at")},
        {
            "versions_before": F.sum("versions").over(_cross_range_window())
            - col("versions"),
            "next_begins": lead("begins").over(_cross_range_window()),
        },
    )
    version_no = (
        or_zero("versions_before") + row_number().over(_within_range_window()) - 1
    )
    return enriched_changes.select(
        "alert_id",
        version_no.cast("int").alias("version_no"),
        *_FORWARD_FILL_COLUMNS,
        "update_id",
        col("changed_at").alias("valid_from"),
        coalesce(lead("changed_at").over(_within_range_window()), "next_begins").alias(
            "valid_to"
        ),
    )


def _with_cross_range_context(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    context_columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``context_columns``, computed from the ``aggregates`` of the alert's other ranges.

    Each range boundary splits at most one alert, which bounds the size of the join's right side.
    """
    multi_range_alerts = (
        df.groupBy(*_RANGE_KEYS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                **context_columns,
                "ranges": count("*").over(Window.partitionBy("alert_id")),
            }
        )
        .filter("ranges > 1")
        .select(*_RANGE_KEYS, *context_columns)
    )
    return df.join(broadcast_if_small(multi_range_alerts), list(_RANGE_KEYS), "left")


def _within_range_window() -> WindowSpec:
    return Window.partitionBy(*_RANGE_KEYS).orderBy(*_ORDER_COLUMNS)


def _cross_range_window() -> WindowSpec:
    return Window.partitionBy("alert_id").orderBy("part")
