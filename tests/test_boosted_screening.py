"""Test the boosted-tree model: holdout performance, reproducibility and scoring from a saved model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from fundsieve import Warehouse
from fundsieve.jobs.boosted_screening import score_feed, train_screening_model
from fundsieve.models.boosting import BoostingParams
from fundsieve.queries.defaults import SCORE_FROM
from fundsieve.queries.learning import boosted_screening_run
from fundsieve.queries.sql import get_expected_sql
from fundsieve.sources.tables import SnapshotTable
from tests.comparison import assert_rows_equal, connect_duckdb

HISTORY_SQL = f"""
SELECT transaction_id, min(transaction_date) >= '{SCORE_FROM}' AS held_out,
       bool_or(({get_expected_sql("rule_reason")}) IS NOT NULL) AS flagged,
       transaction_id IN (
         SELECT transaction_id FROM aml_alerts WHERE status = 'Escalated to FINTRAC'
       ) AS positive
FROM bank_transactions GROUP BY transaction_id HAVING held_out IS NOT NULL
"""


def test_model_outperforms_rules_and_base_rate(spark, data_root, folder):
    scores = (
        boosted_screening_run(spark, str(data_root / "sf0.1"), folder)
        .toArrow()
        .to_pandas()
    )
    with connect_duckdb(data_root / "sf0.1") as connection:
        history = connection.sql(HISTORY_SQL).df()
        feed_count = len(connection.sql("SELECT DISTINCT transaction_id FROM txn_feed"))
    assert dict(scores.origin.value_counts()) == {
        "holdout": history.held_out.sum(),
        "feed": feed_count,
    }
    assert scores.probability.between(0, 1).all()

    holdout = history.merge(scores[scores.origin == "holdout"])
    holdout = holdout.sort_values(
        ["probability", "transaction_id"], ascending=[False, True]
    )
    rule_precision = holdout.positive[holdout.flagged].mean()
    assert (
        holdout.positive.head(holdout.flagged.sum() // 2).mean() >= 1.4 * rule_precision
    )

    def log_loss(probability):
        return -np.log(np.where(holdout.positive, probability, 1 - probability)).mean()

    losses = log_loss(holdout.probability), log_loss(
        history.positive[~history.held_out].mean()
    )
    assert losses[0] <= losses[1] / 2
    model_card = (
        SnapshotTable(spark, f"{folder}/model_card", file_format="json").read().first()
    )
    actual = (
        model_card.rule_precision,
        model_card.model_log_loss,
        model_card.constant_log_loss,
    )
    assert actual == pytest.approx((rule_precision, *losses))


def test_scores_are_independent_of_flags_holdout_labels_and_row_order(
    spark, make, data_root, folder
):
    tables = Warehouse(spark, str(data_root / "sf0.001")).book
    params = BoostingParams(trees=3)
    scored = train_screening_model(tables, SCORE_FROM, folder, params).drop("label")
    modified_tables = tables._replace(
        transactions=tables.transactions.drop("is_flagged", "flag_reason").repartition(
            5
        ),
        alerts=tables.alerts.join(scored, "transaction_id", "left_anti"),
    )
    rescored = train_screening_model(modified_tables, SCORE_FROM, folder, params).drop(
        "label"
    )
    assert sorted(rescored.collect()) == sorted(scored.collect())

    null_fields = dict.fromkeys(
        ["customer_id", "transaction_date", "amount_cad", "transaction_type"]
    )
    for rows in ([{}, {"transaction_id": "T00001"}], [{}, null_fields]):
        score_feed(make.table("txn_feed", *rows), tables.customers, folder)
    feed_log = SnapshotTable(spark, f"{folder}/feed_log").read()
    is_low_risk = col("probability").between(0, 0.1)
    assert_rows_equal(
        feed_log.select("transaction_id", is_low_risk),
        [("T00001", True), ("T00002", True)],
    )
