"""L2-regularised logistic regression with auditable weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, map_from_arrays
from pyspark.sql.types import MapType

from fundsieve.plans.frames import create_single_row_df
from fundsieve.plans.scratch import materialize_and_count, materialize
from fundsieve.schemas import BIGINT, DOUBLE, TEXT, record
from fundsieve.sources.tables import SnapshotTable

# Each of the optimiser's many iterations runs a Spark job, so avoid very small tasks.
_CELLS_PER_TASK = 100_000
_MAX_ITERATIONS = 500

MODEL_SCHEMA = record(
    intercept=DOUBLE, weights=MapType(TEXT, DOUBLE), examples=BIGINT, positives=BIGINT
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model and its training example counts."""

    intercept: float
    weights: Mapping[str, float]
    examples: int
    positives: int

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data contained both classes."""
        return 0 < self.positives < self.examples

    def probability(self) -> Column:
        """Return the predicted probability, computed from the columns named in ``weights``."""
        terms = (col(name) * weight for name, weight in sorted(self.weights.items()))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with ``MODEL_SCHEMA``."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        return create_single_row_df(spark, **{**vars(self), "weights": weights}).to(
            MODEL_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, replacing any previous model."""
        SnapshotTable(spark, path, MODEL_SCHEMA, "json").replace(self.to_frame(spark))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the most recently saved model."""
        return cls(
            **SnapshotTable(spark, path, MODEL_SCHEMA, "json").read().first().asDict()
        )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    tolerance: float = 1e-6,
    decimals: int = 4,
    weight: Column | int = 1,
) -> LogisticModel:
    """Fit the boolean ``label`` column, minimising total log loss plus half the squared L2 norm.

    Identical examples are aggregated first, so the optimiser scans a small weighted table
    regardless of input size. Coefficients are rounded to ``decimals`` places to remove
    floating-point noise from nondeterministic summation order. With only one class, the model
    predicts the smoothed prior. ``weight`` is the number of examples each row represents.
    """
    aggregated_df = examples.groupBy(*features, "label").agg(
        F.sum(lit(weight)).alias("count")
    )
    weighted_df, row_count = materialize_and_count(materialize, aggregated_df)
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    positives = label_counts.get(True, 0)
    negatives = label_counts.get(False, 0)
    total = positives + negatives
    if not (positives and negatives):
        prior = math.log((positives + 1) / (negatives + 1))
        return LogisticModel(prior, dict.fromkeys(features, 0.0), total, positives)

    model = LogisticRegression(
        weightCol="count",
        regParam=1 / total,
        standardization=False,
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
    ).fit(
        weighted_df.coalesce(math.ceil(row_count / _CELLS_PER_TASK)).select(
            array_to_vector(array(*features).cast("array<double>")).alias("features"),
            col("label").cast("double"),
            "count",
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit did not converge in {_MAX_ITERATIONS} iterations"
        )
    weights = {
        name: round(float(w), decimals) for name, w in zip(features, model.coefficients)
    }
    return LogisticModel(round(model.intercept, decimals), weights, total, positives)
