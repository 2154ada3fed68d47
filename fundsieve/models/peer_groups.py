"""Peer groups: k-means clusters of customers with similar transaction behaviour."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    lit,
    ln,
    log1p,
    max_by,
    pmod,
    posexplode,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from fundsieve.functions.arithmetic import or_zero
from fundsieve.functions.rules import in_high_risk_country, is_cash
from fundsieve.plans.frames import create_single_row_df
from fundsieve.policy import DEFAULT_POLICY, Policy

BEHAVIOUR_FEATURES = (
    "log_txn_count",
    "log_mean_amount",
    "cash_share",
    "high_risk_share",
)

# Differently seeded runs share each pass, until no run reduces its cost by more than this fraction.
_NUM_RUNS = 16
_MIN_RUN_IMPROVEMENT = 0.02
# Clustering has converged when at most this fraction of customers would be reassigned.
_CONVERGENCE_FRACTION = 0.02
# Floating-point sums depend on summation order; rounding to this precision keeps them reproducible.
_DECIMALS = 10


@dataclass(frozen=True)
class PeerModel:
    """Feature scaling statistics, the centroids used for assignment, and each group's mean."""

    means: np.ndarray
    spreads: np.ndarray
    centres: np.ndarray
    group_means: np.ndarray

    def assign(self, behaviour: DataFrame) -> DataFrame:
        """Return each customer's ``peer_group`` and ``distance`` from that group's mean."""
        group = _nearest_centroid(self.centres)
        return _standardise(behaviour, self.means, self.spreads).select(
            "customer_id",
            "txn_count",
            group.alias("peer_group"),
            sqrt(_squared_distances(self.group_means)[group]).alias("distance"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single row of arrays, in the order of ``features``."""
        arrays = {name: values.tolist() for name, values in vars(self).items()}
        return create_single_row_df(spark, features=list(BEHAVIOUR_FEATURES), **arrays)


def customer_behaviour(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each customer's ``txn_count`` and the four clustering features."""
    txn_count = count("*")
    positive_amount = when(col("amount_cad") > 0, col("amount_cad"))
    mean_amount = try_divide(
        F.sum(positive_amount).cast("double"), count(positive_amount)
    )
    return (
        transactions.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            txn_count.alias("txn_count"),
            ln(txn_count).alias("log_txn_count"),
            log1p(or_zero(mean_amount)).alias("log_mean_amount"),
            (count_if(is_cash()) / txn_count).alias("cash_share"),
            (count_if(in_high_risk_country(policy)) / txn_count).alias(
                "high_risk_share"
            ),
        )
    )


def fit_peer_groups(behaviour: DataFrame, num_groups: int = 8) -> PeerModel:
    """Cluster the output of :func:`customer_behaviour` with k-means.

    The input is read several times and should be materialized. Initialisation and Lloyd's
    iterations both run on all customers, and only centroids are collected to the driver. Sampling
    is hash-based because Spark ML's own initialisation depends on how the rows are partitioned.
    """
    means, stddevs = _compute_scaling_stats(behaviour)
    points = _standardise(behaviour, means, stddevs)
    centroids = _fit_best_centroids(points, _init_centroids(points, num_groups))
    while True:
        group_means = _update_centroids(points, centroids)
        reassigned = (
            _nearest_centroid(centroids) != _nearest_centroid(group_means)
        ).cast("int")
        if points.agg(or_zero(avg(reassigned))).first()[0] <= _CONVERGENCE_FRACTION:
            return PeerModel(means, stddevs, centroids, group_means)
        centroids = group_means


def _compute_scaling_stats(behaviour: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and standard deviation (exactly 0 for a constant feature)."""
    stddevs = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in BEHAVIOUR_FEATURES
    )
    row = behaviour.agg(
        array(*(or_zero(avg(name)) for name in BEHAVIOUR_FEATURES)),
        array(*map(or_zero, stddevs)),
    ).first()
    return np.round(row[0], _DECIMALS), np.round(row[1], _DECIMALS + 2)


def _standardise(
    behaviour: DataFrame, means: np.ndarray, stddevs: np.ndarray
) -> DataFrame:
    return behaviour.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                BEHAVIOUR_FEATURES, means.tolist(), stddevs.tolist()
            )
        }
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        diffs = [
            f"({name} - ({value!r}D))"
            for name, value in zip(BEHAVIOUR_FEATURES, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster's points. Empty clusters keep their current centroid."""
    means = centroids.copy()
    for group, *mean in (
        points.groupBy(_nearest_centroid(centroids)).avg(*BEHAVIOUR_FEATURES).collect()
    ):
        means[group] = mean
    return means.round(_DECIMALS)


def _init_centroids(points: DataFrame, num_groups: int) -> np.ndarray:
    """Choose each run's initial centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Dividing each squared distance by an exponential variate and taking the maximum samples a
    customer with probability proportional to that squared distance, in a single aggregation.
    """
    centroids = np.zeros((_NUM_RUNS, num_groups, len(BEHAVIOUR_FEATURES)))
    for group in range(num_groups):
        sample_hash = pmod(xxhash64("customer_id", "run", lit(group)), lit(2**50))
        sample_weight = col("gap") + 10.0 ** -_DECIMALS if group else lit(1.0)
        candidates = _assign_clusters_per_run(points, centroids).withColumn(
            "claim", sample_weight / -ln((sample_hash + 0.5) / 2**50)
        )
        sampled = candidates.groupBy("run").agg(
            *(max_by(name, "claim") for name in BEHAVIOUR_FEATURES)
        )
        for run, *point in sampled.collect():
            centroids[run, group:] = point
    return centroids


def _fit_best_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Apply Lloyd's iterations to all runs together and return the lowest-cost run's centroids."""
    costs = np.full(_NUM_RUNS, np.inf)
    while True:
        previous_costs, costs = costs, np.zeros(_NUM_RUNS)
        agg_exprs = (F.sum("gap"), *map(avg, BEHAVIOUR_FEATURES))
        group_stats = (
            _assign_clusters_per_run(points, centroids)
            .groupBy("run", "group")
            .agg(*agg_exprs)
        )
        for run, group, cost, *mean in group_stats.collect():
            centroids[run, group] = np.round(mean, _DECIMALS)
            costs[run] += cost
        if (costs >= (1 - _MIN_RUN_IMPROVEMENT) * previous_costs).all():
            return centroids[np.isclose(costs, costs.min()).argmax()]


def _assign_clusters_per_run(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and ``run``, with the nearest ``group`` and squared distance ``gap``."""
    num_runs, num_groups, num_features = centroids.shape
    # Pass the centroids as data instead of inlining them, so every pass reuses the generated code.
    centroids_json = json.dumps(centroids.reshape(num_runs, -1).tolist())
    flat_centroids = from_json(lit(centroids_json), "array<array<double>>")
    distance_exprs = (
        " + ".join(
            f"pow({name} - flat[{offset + i}], 2)"
            for i, name in enumerate(BEHAVIOUR_FEATURES)
        )
        for offset in range(0, num_groups * num_features, num_features)
    )
    return (
        points.select("*", posexplode(flat_centroids).alias("run", "flat"))
        .withColumn("gaps", expr(f"array({', '.join(distance_exprs)})"))
        .withColumn("gap", array_min("gaps"))
        .withColumn("group", array_position("gaps", col("gap")) - 1)
    )
