"""Default parameter values for the named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from fundsieve.plans.scratch import create_scratch_folder

# The reporting year and the start of its last quarter, which is the models' holdout period.
YEAR = 2024
SCORE_FROM = date(2024, 10, 1)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new scratch directory scoped to the application."""
    return out_dir or create_scratch_folder(spark, "output")


def resolve_run_date(as_of: date | None) -> date:
    """Return ``as_of``, defaulting to today."""
    return as_of or date.today()
