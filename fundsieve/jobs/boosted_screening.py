"""Gradient-boosted screening model: training, evaluation against the rules, and feed scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, log, when

from fundsieve.functions.dates import date_literal
from fundsieve.jobs.learning import select_labelled_scores, build_training_metadata
from fundsieve.models.boosting import BoostedModel, BoostingParams, fit_boosted
from fundsieve.models.features import (
    SCREENING_FEATURES,
    label_examples,
    screening_examples,
)
from fundsieve.operators.evaluation import precision_at
from fundsieve.plans.frames import (
    materialize_locally,
    create_single_row_df,
    combine_summaries,
)
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.outputs import publish
from fundsieve.sources.tables import SnapshotTable
from fundsieve.sources.warehouse import Book


def train_screening_model(
    tables: Book,
    holdout_start: date,
    folder: str,
    params: BoostingParams = BoostingParams(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train and save a model that predicts escalation, using data before ``holdout_start``.

    The saved model then scores the holdout transactions, and the logged scores and features are
    returned. The model card compares it with two baselines: the screening rules and a constant
    prediction of the training set's positive rate.
    """
    spark = tables.customers.sparkSession
    is_holdout = col("day") >= date_literal(holdout_start)
    examples = screening_examples(tables.transactions, tables.customers, policy)
    examples = materialize(label_examples(examples, tables.alerts))
    train_df = examples.filter(~is_holdout)
    fit_boosted(train_df, SCREENING_FEATURES, params).save(spark, f"{folder}/model")

    model = BoostedModel.load(spark, f"{folder}/model")
    scored_df = publish(
        model.score(examples.filter(is_holdout)), f"{folder}/holdout_log"
    )
    model_card = combine_summaries(
        build_training_metadata(
            train_df, "gradient-boosted trees", SCREENING_FEATURES, holdout_start
        ),
        create_single_row_df(spark, **params._asdict()),
        _compute_model_metrics(
            scored_df, model.calibration.positives / max(model.calibration.examples, 1)
        ),
    )
    publish(model_card, f"{folder}/model_card", "json")
    return scored_df


def score_feed(
    feed: DataFrame, customers: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per feed transaction with its features and the saved model's ``probability``.

    The rows are also upserted into the feed log, replacing earlier scores for the same ids.
    """
    model = BoostedModel.load(feed.sparkSession, f"{folder}/model")
    scored_df = materialize(model.score(screening_examples(feed, customers, policy)))
    SnapshotTable(feed.sparkSession, f"{folder}/feed_log").upsert(
        scored_df, ["transaction_id"]
    )
    return scored_df


def _compute_model_metrics(
    scored_df: DataFrame, train_positive_rate: float
) -> DataFrame:
    def log_loss(probability: Column) -> Column:
        return -avg(log(when(col("label"), probability).otherwise(1 - probability)))

    label_if_flagged = when(col("any_rule") == 1, col("label").cast("int"))
    metrics_df = materialize_locally(
        scored_df.agg(
            count(label_if_flagged).alias("held_out_flagged"),
            avg(label_if_flagged).alias("rule_precision"),
            log_loss(col("probability")).alias("model_log_loss"),
            log_loss(lit(train_positive_rate)).alias("constant_log_loss"),
        )
    )
    top_k = metrics_df.first()["held_out_flagged"] // 2
    precision_df = precision_at(
        select_labelled_scores(scored_df, "probability"), "probability", top_k
    )
    return combine_summaries(metrics_df, precision_df.toDF("model_precision"))
