"""Train the scoring and peer-group models, and save the artifacts needed for model governance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, rint

from fundsieve.functions.dates import date_literal
from fundsieve.models.features import FEATURES, alert_examples, transaction_examples
from fundsieve.models.logistic import LogisticModel, fit_logistic
from fundsieve.models.peer_groups import customer_behaviour, fit_peer_groups
from fundsieve.operators.evaluation import area_under_curve, precision_at
from fundsieve.plans.frames import combine_summaries
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.outputs import publish
from fundsieve.sources.warehouse import Book

# Scores are rounded to this many decimal places when computing model card metrics.
_MODEL_CARD_DECIMALS = 4


def score_alerts(
    book: Book, score_from: date, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Train on alerts resolved before ``score_from`` and predict escalation for later alerts."""
    score_col = "escalation_probability"
    examples = alert_examples(book, policy)
    scored, metadata = _train_and_score(examples, score_from, score_col, folder)
    metrics = area_under_curve(
        select_labelled_scores(scored, score_col), score_col
    ).toDF("held_out_escalated", "held_out_closed", "held_out_auc")
    publish(combine_summaries(metadata, metrics), f"{folder}/model_card", "json")
    return scored.select("alert_id", score_col)


def score_transactions(
    book: Book, score_from: date, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Train an escalation model on transactions before ``score_from`` and score later ones.

    The model card compares the precision of the stored flags with the model's precision at k,
    where k is half the number of flagged transactions.
    """
    score_col = "anomaly_score"
    examples = transaction_examples(book, policy)
    scored, metadata = _train_and_score(examples, score_from, score_col, folder)
    flagged = scored.filter(col("flagged") == 1).select(col("label").cast("int"))
    flag_count, flag_precision = flagged.agg(count("*"), avg("label")).first()
    metrics = precision_at(
        select_labelled_scores(scored, score_col), score_col, flag_count // 2
    ).select(
        lit(flag_count).alias("held_out_flagged"),
        lit(flag_precision).cast("double").alias("flag_precision"),
        col("precision").alias("model_precision"),
    )
    publish(combine_summaries(metadata, metrics), f"{folder}/model_card", "json")
    return scored.select("transaction_id", score_col)


def cluster_peer_groups(
    transactions: DataFrame,
    folder: str,
    num_groups: int = 8,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster customers, save the scaling parameters and centroids, and return the assignments."""
    features = materialize(customer_behaviour(transactions, policy))
    model = fit_peer_groups(features, num_groups)
    publish(model.to_frame(transactions.sparkSession), f"{folder}/model", "json")
    return model.assign(features)


def _train_and_score(
    examples: DataFrame, score_from: date, score_col: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a model on the examples before ``score_from``, then score the later ones.

    Returns the published score log, which includes the features, and one row of training metadata.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    is_held_out = col("day") >= date_literal(score_from)
    training = examples.filter(~is_held_out & isnotnull("label"))
    fit_logistic(training, FEATURES).save(spark, f"{folder}/model")

    model = LogisticModel.load(spark, f"{folder}/model")
    scored = examples.filter(is_held_out).withColumn(score_col, model.probability())
    metadata = build_training_metadata(
        training, "ridge logistic regression", FEATURES, score_from
    )
    return publish(scored, f"{folder}/score_log"), metadata


def build_training_metadata(
    training: DataFrame, method: str, features: Sequence[str], score_from: date
) -> DataFrame:
    """Summarise the training data and method in a single row for the model card."""
    return training.agg(
        lit(method).alias("method"),
        lit(list(features)).alias("features"),
        F.min("day").alias("trained_from"),
        F.max("day").alias("trained_to"),
        count("*").alias("training_examples"),
        count_if("label").alias("training_positives"),
        date_literal(score_from).alias("scored_from"),
    )


def select_labelled_scores(scored: DataFrame, score_col: str) -> DataFrame:
    """Return the labelled rows in the schema that the ranking metrics expect."""
    return scored.filter(isnotnull("label")).select(
        rint(col(score_col) * 10**_MODEL_CARD_DECIMALS).alias(score_col),
        col("label").cast("int").alias("positives"),
        (~col("label")).cast("int").alias("negatives"),
    )
