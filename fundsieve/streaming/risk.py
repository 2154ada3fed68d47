"""Incremental customer risk scoring from transaction and alert streams."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from fundsieve.functions.arithmetic import or_zero
from fundsieve.operators.risk import (
    COUNT_COLUMNS,
    RATING_POINTS,
    RISK_RESULT_COLUMNS,
    risk_events,
    with_risk_score,
)
from fundsieve.plans.frames import stack
from fundsieve.schemas import RISK_SCORES, record
from fundsieve.sources.change_feed import ChangeFeed
from fundsieve.streaming.job import StreamJob

_SCORES_SCHEMA = record(
    *(
        RISK_SCORES[name]
        for name in ("customer_id", *COUNT_COLUMNS, *RISK_RESULT_COLUMNS)
    )
)


class RiskScoreStream(StreamJob):
    """Incrementally updates the risk score of every active customer.

    The state holds each customer's rating, politically exposed person (PEP) flag and four counts.
    """

    @cached_property
    def _scores(self) -> ChangeFeed:
        return ChangeFeed(self.spark, f"{self.folder}/scores", _SCORES_SCHEMA)

    def start(
        self, transactions: DataFrame, alerts: DataFrame, customers: DataFrame
    ) -> StreamingQuery:
        """Start the query on streams of transactions and alerts, with a static customer master."""
        ratings = lit(list(RATING_POINTS))
        # Encode the rating as an integer to avoid a sort-based aggregation.
        rating_index = or_zero(array_position(ratings, col("risk_rating"))).cast("int")
        customer_master = customers.select(
            "customer_id", "is_pep", rating_index.alias("rating_no")
        )
        events = risk_events(transactions, alerts, self.policy).withColumn(
            "is_active", lit(True)
        )
        features = (
            stack(
                events.filter(isnotnull("customer_id")),
                self._as_stream(customer_master, "customers"),
            )
            .groupBy("customer_id")
            .agg(
                *(or_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
                *(
                    F.max(name).alias(name)
                    for name in ("is_pep", "rating_no", "is_active")
                ),
            )
            .filter("is_active AND rating_no IS NOT NULL")
            .withColumn("risk_rating", get(ratings, col("rating_no") - 1))
        )
        return self._on_each_delivery(
            with_risk_score(features), "update", self._scores.record
        )

    def result(self) -> DataFrame:
        """Return the current scores."""
        return self._scores.latest("customer_id")

    def changes(self, after: int = -1) -> DataFrame:
        """Return the score updates whose ``delivery`` is greater than ``after``."""
        return self._scores.read(after)
