"""Gradient-boosted decision trees with calibrated probabilities."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, least, lit
from pyspark.sql.types import ArrayType

from fundsieve.models.logistic import MODEL_SCHEMA, LogisticModel, fit_logistic
from fundsieve.plans.scratch import materialize_and_count, materialize
from fundsieve.schemas import TEXT, record
from fundsieve.sources.tables import SnapshotTable

_CELLS_PER_TASK = 500_000
_LOW_MARGIN_THRESHOLD = -1.5
_MARGIN_COLUMNS = ("margin", "low_margin")
_MODEL_RECORD_SCHEMA = record(*MODEL_SCHEMA, features=ArrayType(TEXT), trees=TEXT)


class BoostingParams(NamedTuple):
    """Number of trees, maximum depth, and the learning rate applied to each tree after the first."""

    trees: int = 20
    depth: int = 4
    step_size: float = 0.3


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble over ``features``, with a logistic calibration from margin to probability.

    Spark's boosting uses first-order gradient steps, which stall at low margins and greatly
    overestimate rare outcomes. The calibration (Platt, 1999) therefore fits a separate slope for
    low margins. ``trees`` is None if the training data had only one class.
    """

    features: Sequence[str]
    trees: GBTClassificationModel | None
    calibration: LogisticModel

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the calibrated ``probability`` of the positive class."""
        margins = _with_margins(examples, self.trees, self.features)
        return margins.withColumn("probability", self.calibration.probability()).drop(
            *_MARGIN_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new subdirectory, then replace the previous model record."""
        trees_dir = self.trees and f"trees-{uuid.uuid4().hex}"
        if trees_dir:
            self.trees.write().session(spark).save(f"{path}/{trees_dir}")
        metadata = {
            "features": lit(list(self.features)),
            "trees": lit(trees_dir).cast(TEXT),
        }
        _open_model_table(spark, path).replace(
            self.calibration.to_frame(spark).withColumns(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load the most recently saved model."""
        *calibration, features, trees_dir = (
            _open_model_table(spark, path).read().first()
        )
        trees = trees_dir and GBTClassificationModel.read().session(spark).load(
            f"{path}/{trees_dir}"
        )
        return cls(features, trees, LogisticModel(*calibration))


def fit_boosted(
    examples: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> BoostedModel:
    """Fit a calibrated model that predicts the boolean ``label`` column from integer features.

    Identical examples are aggregated into weighted rows, so each tree uses all the data but scans
    only a small table. That table is partitioned and sorted by value to make the trees independent
    of input row order.
    """
    weighted_df, row_count = materialize_and_count(
        materialize, examples.groupBy(*features, "label").count()
    )
    trees = None
    if weighted_df.select("label").distinct().count() == 2:
        partitioned_df = weighted_df.repartition(
            math.ceil(row_count / _CELLS_PER_TASK), *features
        )
        trees = GBTClassifier(
            weightCol="count",
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.step_size,
            seed=0,
        ).fit(
            partitioned_df.sortWithinPartitions(*features, "label").select(
                _assemble_features(features).alias("features"),
                col("label").cast("double"),
                "count",
            )
        )
    margins = _with_margins(weighted_df, trees, features)
    return BoostedModel(
        features, trees, fit_logistic(margins, _MARGIN_COLUMNS, weight=col("count"))
    )


def _with_margins(
    df: DataFrame, trees: GBTClassificationModel | None, features: Sequence[str]
) -> DataFrame:
    if trees is None:
        return df.withColumns(dict.fromkeys(_MARGIN_COLUMNS, lit(0.0)))
    predictions = trees.transform(
        df.withColumn("features", _assemble_features(features))
    )
    margin = vector_to_array("rawPrediction")[1]
    margins = dict(
        zip(_MARGIN_COLUMNS, (margin, least(margin - _LOW_MARGIN_THRESHOLD, lit(0.0))))
    )
    return predictions.withColumns(margins).select(*df.columns, *_MARGIN_COLUMNS)


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>"))


def _open_model_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{path}/record", _MODEL_RECORD_SCHEMA, "json")
