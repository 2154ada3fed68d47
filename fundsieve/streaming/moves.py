"""Conversion of streaming alert updates into signed workload deltas by assignee and status.

A streaming aggregation emits only a key's new value. Retracting an alert from its previous group
also requires the old value, so this module implements a custom stateful operator.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundsieve.plans.frames import stack
from fundsieve.schemas import BIGINT, MONEY, TEXT, record

GROUP_COLUMNS = ("assigned_to", "status")
WORKLOAD_DELTAS_SCHEMA = record(
    alert_id=TEXT, assigned_to=TEXT, status=TEXT, alert_count=BIGINT, total_amount=MONEY
)

# Bucket alerts into shared state rows, since each row a micro-batch touches costs a Python call.
_ALERTS_PER_ROW = 64
_INITIAL_VERSION = -(2**63)

_FIELD_UPDATE_SCHEMA = "struct<changed: long, update_id: long, value: string>"
_STATE_SCHEMA = f"alerts array<struct<alert_id: string, cents: long, settings: array<{_FIELD_UPDATE_SCHEMA}>>>"
_RAW_DELTAS_SCHEMA = (
    "alert_id string, assigned_to string, status string, alert_count long, cents long"
)


def compute_workload_deltas(
    updates: DataFrame, queue: DataFrame, queue_size: int
) -> DataFrame:
    """Emit a negative delta for the group an alert leaves and a positive one for its new group.

    ``queue`` is a stream that emits all ``queue_size`` alerts in the first micro-batch. Status and
    assignee are resolved independently by latest ``changed_at``, then highest ``update_id``.
    Duplicates, superseded updates and updates to unknown alerts emit no deltas and are discarded.
    """

    def drop_superseded(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            newest_first = chunk.sort_values(["changed", "update_id"], ascending=False)
            for field in GROUP_COLUMNS:
                yield newest_first.dropna(subset=field).drop_duplicates("alert_id")

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        alerts = {alert[0]: alert for alert in state.get[0]} if state.exists else {}
        pending_updates: dict[str, list[tuple]] = {}
        for row in (row for chunk in chunks for row in chunk.itertuples()):
            versions = [
                (row.changed, row.update_id, getattr(row, field))
                for field in GROUP_COLUMNS
            ]
            if row.is_stored:
                alerts[row.alert_id] = (row.alert_id, row.cents, versions)
            else:
                pending_updates[row.alert_id] = [
                    *map(
                        pick_latest_non_null,
                        pending_updates.get(row.alert_id, versions),
                        versions,
                    )
                ]

        deltas = []
        for alert_id in pending_updates.keys() & alerts.keys():
            _, cents, old = alerts[alert_id]
            new = [*map(pick_latest_non_null, old, pending_updates[alert_id])]
            alerts[alert_id] = (alert_id, cents, new)
            old_group, new_group = (
                [value for *_, value in versions] for versions in (old, new)
            )
            if old_group != new_group:
                deltas += [
                    (alert_id, *old_group, -1, -cents),
                    (alert_id, *new_group, 1, cents),
                ]
        state.update(([*alerts.values()],))
        if deltas:
            yield pd.DataFrame(
                deltas, columns=["alert_id", *GROUP_COLUMNS, "alert_count", "cents"]
            )

    def pick_latest_non_null(*versions: tuple) -> tuple:
        return max(versions, key=lambda version: (pd.notna(version[2]), *version[:2]))

    changes = updates.select(
        "alert_id",
        unix_micros("changed_at").alias("changed"),
        "update_id",
        *GROUP_COLUMNS,
    )
    cents = (col("amount_cad") * 100).cast("long").alias("cents")
    initial_alerts = queue.select(
        "alert_id", *GROUP_COLUMNS, cents, lit(True).alias("is_stored")
    )
    state_bucket = pmod(xxhash64("alert_id"), lit(queue_size // _ALERTS_PER_ROW + 1))
    return (
        # Drop superseded updates before the shuffle to limit skew from frequently updated alerts.
        stack(changes.mapInPandas(drop_superseded, changes.schema), initial_alerts)
        .fillna(
            {
                "changed": _INITIAL_VERSION,
                "update_id": 0,
                "cents": 0,
                "is_stored": False,
            }
        )
        .withColumn("state_row", state_bucket)
        .groupBy("state_row")
        .applyInPandasWithState(
            update_state,
            _RAW_DELTAS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("total_amount", (col("cents") * Decimal("0.01")).cast(MONEY))
        .drop("cents")
    )
