"""Tests for the ML jobs: holdout performance, reproducibility and absence of data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from fundsieve import Warehouse
from fundsieve.functions.dates import half_year_periods
from fundsieve.jobs.learning import (
    cluster_peer_groups,
    score_alerts,
    score_transactions,
)
from fundsieve.models.features import FEATURES
from fundsieve.models.risk_weights import risk_weight_fit
from fundsieve.operators.risk import SCORE_COMPONENTS, customer_risk_scores
from fundsieve.operators.risk_history import filter_by_period
from fundsieve.sources.tables import SnapshotTable
from fundsieve.sources.warehouse import Book
from fundsieve.vocabulary import CASH_TYPES, CLOSED, ESCALATED
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.tables import amounts, day

SCORING_START_DATE = date(2024, 10, 1)


@pytest.fixture(scope="module")
def sample(spark, data_root) -> Book:
    return Warehouse(spark, str(data_root / "sf0.01")).book


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> Book:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Warehouse(spark, str(data_dir)).book


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank(na_option="top")
    n_positive = is_positive.sum()
    return (
        (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~is_positive).sum()
    )


def read_model_card(spark, model_dir: str):
    return (
        SnapshotTable(spark, f"{model_dir}/model_card", file_format="json")
        .read()
        .first()
    )


def test_alert_scores_outperform_amount_baseline_without_label_leakage(
    spark, sample, folder
):
    scores = score_alerts(sample, SCORING_START_DATE, folder)
    resolved = (
        scores.join(sample.alerts, "alert_id")
        .where(col("status").isin(ESCALATED, CLOSED))
        .toPandas()
    )
    was_escalated = resolved.status == ESCALATED
    auc = compute_roc_auc(resolved.escalation_probability, was_escalated)
    assert auc > max(
        0.7, compute_roc_auc(resolved.amount_cad.astype(float), was_escalated)
    )
    assert read_model_card(spark, folder).held_out_auc == pytest.approx(auc, abs=1e-3)
    assert set(FEATURES) < set(
        SnapshotTable(spark, f"{folder}/score_log").read().columns
    )

    status = when(col("alert_date") >= SCORING_START_DATE, CLOSED).otherwise(
        col("status")
    )
    relabelled = sample._replace(
        alerts=sample.alerts.withColumn("status", status).repartition(5)
    )
    assert sorted(
        score_alerts(relabelled, SCORING_START_DATE, folder).collect()
    ) == sorted(scores.collect())


def test_transaction_scores_outperform_flags_without_label_leakage(
    spark, sample, folder
):
    scores = score_transactions(sample, SCORING_START_DATE, folder)
    ranked_ids = [
        row[0]
        for row in scores.orderBy(desc("anomaly_score"), "transaction_id").collect()
    ]
    flagged_ids = {
        row.transaction_id for row in sample.transactions.where("is_flagged").collect()
    } & set(ranked_ids)
    positive_ids = {
        row.transaction_id for row in sample.alerts.collect() if row.status == ESCALATED
    }
    top_ids = set(ranked_ids[: len(flagged_ids) // 2])
    precision = len(top_ids & positive_ids) / len(top_ids)
    flag_precision = len(flagged_ids & positive_ids) / len(flagged_ids)
    assert precision > 1.3 * flag_precision
    model_card = read_model_card(spark, folder)
    assert (model_card.model_precision, model_card.flag_precision) == pytest.approx(
        (precision, flag_precision), abs=0.02
    )

    without_future_alerts = sample._replace(
        alerts=sample.alerts.join(scores, "transaction_id", "left_anti")
    )
    assert sorted(
        score_transactions(without_future_alerts, SCORING_START_DATE, folder).collect()
    ) == sorted(scores.collect())


def test_each_alert_and_transaction_in_scoring_period_is_scored_once(awkward, tmp_path):
    first_dates = awkward.transactions.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("day")
    )
    expected_ids_by_scorer = {
        score_alerts: awkward.alerts.where(
            col("alert_date") >= SCORING_START_DATE
        ).select("alert_id"),
        score_transactions: first_dates.where(col("day") >= SCORING_START_DATE).select(
            "transaction_id"
        ),
    }
    for scorer, expected_ids in expected_ids_by_scorer.items():
        scores = scorer(
            awkward, SCORING_START_DATE, str(tmp_path / scorer.__name__)
        ).collect()
        assert_rows_equal([row[:1] for row in scores], expected_ids)
        assert all(0 <= row[1] <= 1 for row in scores)


def test_alert_score_falls_back_to_smoothed_base_rate_for_single_class(make, folder):
    base_tables = make.book(
        alerts=[{"status": ESCALATED}, {"status": ESCALATED}, {"alert_date": day(300)}]
    )
    assert_rows_equal(
        score_alerts(base_tables, SCORING_START_DATE, folder), [("A00003", 0.75)]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_fitted_weights_match_newtons_method(request, tables):
    base_tables, (feature_period, label_period) = request.getfixturevalue(
        tables
    ), half_year_periods(2024)
    scores = (
        customer_risk_scores(filter_by_period(base_tables, feature_period))
        .dropna(subset="score_base")
        .toPandas()
    )
    escalations = (
        filter_by_period(base_tables, label_period)
        .alerts.where(col("status") == ESCALATED)
        .toPandas()
    )
    labels = scores.customer_id.isin(escalations.customer_id).to_numpy(float)
    design_matrix = np.c_[
        np.ones(len(scores)), scores[list(SCORE_COMPONENTS)].to_numpy(float) / 10
    ]

    penalty = np.diag([0.0] + [1.0] * 5)
    weights = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T * (p * (1 - p)) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (p - labels) + penalty @ weights
        )

    actual = {
        row.term: row
        for row in risk_weight_fit(base_tables, feature_period, label_period).collect()
    }
    assert [
        actual[term].weight for term in ("intercept", *SCORE_COMPONENTS)
    ] == pytest.approx(weights, rel=1e-3)
    assert {(row.examples, row.positives) for row in actual.values()} == {
        (len(labels), labels.sum())
    }


def test_weight_fit_is_empty_for_single_class(make):
    assert risk_weight_fit(make.book([{}, {}]), *half_year_periods(2024)).isEmpty()


def compute_standardised_features(transactions: pd.DataFrame) -> pd.DataFrame:
    amount = transactions.amount_cad.astype(float)
    per_customer = transactions.assign(
        positive=amount.where(amount > 0),
        cash=transactions.transaction_type.isin(CASH_TYPES),
        offshore=transactions.counterparty_country.isin(
            ["Cayman Islands", "Panama", "Nigeria"]
        ),
    ).groupby("customer_id")
    features = (
        per_customer[["cash", "offshore"]]
        .mean()
        .assign(
            rows=np.log(per_customer.size()),
            amount=np.log1p(per_customer.positive.mean().fillna(0)),
        )
    )
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def compute_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(30):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["sample", "awkward", "larger"])
def test_peer_groups_are_compact_converged_and_reproducible(
    request, spark, data_root, folder, tables
):
    if tables == "larger":
        transactions = Warehouse(spark, str(data_root / "sf0.1")).transactions
    else:
        transactions = request.getfixturevalue(tables).transactions
    result = cluster_peer_groups(transactions, folder)
    points = compute_standardised_features(transactions.toArrow().to_pandas())
    actual = result.toPandas().set_index("customer_id").loc[points.index]

    centroids = points.groupby(actual.peer_group).mean()
    distances = np.sqrt(
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    )
    assigned_distances = distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.peer_group)
    ]
    assert set(actual.peer_group) <= set(range(8))
    assert actual.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-8)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.97
    assert (assigned_distances**2).sum() <= 1.05 * compute_best_kmeans_cost(
        points.to_numpy()
    )
    assert_rows_equal(cluster_peer_groups(transactions.repartition(7), folder), result)


def test_clustering_is_exact_with_fewer_distinct_points_than_clusters(make, folder):
    rows = [
        row for n in range(30) for row in amounts(10 ** (n % 3), customer_id=f"C{n}")
    ]
    actual = cluster_peer_groups(make.transactions(*rows), folder).toPandas()
    assert sorted(actual.peer_group.value_counts()) == [10, 10, 10]
    assert actual.distance.max() < 1e-8
