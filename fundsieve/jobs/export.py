"""CSV export consumed by the monitoring job and the statistical report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fundsieve.functions.arithmetic import or_zero
from fundsieve.operators.exposure import jurisdiction_exposure
from fundsieve.operators.risk import customer_risk_scores
from fundsieve.operators.structuring import detect_structuring
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import stack
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL
from fundsieve.sources.csv_files import read_csv_typed, write_csv
from fundsieve.sources.warehouse import Book

# Column summed to produce each dataset's control total.
_CHECKSUM_COLUMNS = {
    "customers": "monthly_income_est",
    "transactions": "amount_cad",
    "alerts": "amount_cad",
    "structuring_suspects": "total_amount",
    "customer_risk_scores": "composite_risk_score",
    "jurisdiction_exposure": "total_cad",
}


def build_export_datasets(
    tables: Book, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build the six export datasets: three base tables and three derived tables."""
    return {
        **tables._asdict(),
        "structuring_suspects": detect_structuring(tables.transactions, policy),
        "customer_risk_scores": customer_risk_scores(tables, policy),
        "jurisdiction_exposure": jurisdiction_exposure(tables.transactions, policy),
    }


def export_csv(datasets: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each dataset to its own subfolder and return the DataFrames read back from CSV."""

    def export_dataset(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, folder, name)
        return read_csv_typed(df.sparkSession, folder, name, df.schema)

    spark = next(iter(datasets.values())).sparkSession
    export_tasks = (partial(export_dataset, name, df) for name, df in datasets.items())
    return dict(zip(datasets, run_together(spark, *export_tasks)))


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each dataset's ``row_count`` and ``check_sum`` for downstream reconciliation."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        checksum_col = col(_CHECKSUM_COLUMNS[name]).cast(MONEY_TOTAL)
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            or_zero(F.sum(checksum_col)).alias("check_sum"),
        )

    return stack(*(compute_totals(name, df) for name, df in datasets.items()))
