"""Load incoming transaction CSV files into a typed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from fundsieve.errors import VerificationError
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import spread, stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize_and_count, materialize
from fundsieve.schemas import CSV_LINES, TRANSACTIONS
from fundsieve.sources.csv_lines import parse_transaction_lines
from fundsieve.sources.tables import AppendOnlyTable


def load_transaction_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Load valid lines with a new transaction id and quarantine the rest.

    Returns the ``outcome`` of every line processed so far, with the stored values for loaded lines.
    Lines written to either table by a previous run are skipped.
    """
    spark = lines.sparkSession
    target = AppendOnlyTable(spark, f"{folder}/transactions")
    quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
    for table in (target, quarantine):
        if table.exists():
            lines = lines.join(table.read().select("line_id"), "line_id", "left_anti")

    parsed_df, line_count = materialize_and_count(
        materialize, parse_transaction_lines(spread(lines, "line_id"))
    )
    duplicates_df = _find_duplicate_lines(parsed_df, target).withColumn(
        "repeat", lit("duplicate")
    )
    checked_df = parsed_df.join(duplicates_df, "line_id", "left")
    reject_reason = coalesce("fault", "repeat")
    valid_df = checked_df.filter(reject_reason.isNull()).select(
        "line_id", *TRANSACTIONS.names
    )
    rejected_df = checked_df.filter(reject_reason.isNotNull()).select(
        *CSV_LINES.names, reject_reason.alias("reason")
    )
    written_dfs = run_together(
        spark, partial(target.append, valid_df), partial(quarantine.append, rejected_df)
    )

    written_count = stack(*written_dfs).count()
    if written_count != line_count:
        raise VerificationError(
            f"{written_count} lines were stored of {line_count} delivered"
        )
    return stack(
        target.read().select(
            "line_id", lit("loaded").alias("outcome"), *TRANSACTIONS.names
        ),
        quarantine.read().select("line_id", col("reason").alias("outcome")),
    )


def _find_duplicate_lines(parsed_df: DataFrame, target: AppendOnlyTable) -> DataFrame:
    """Find valid lines whose transaction id is already loaded or on an earlier valid line."""
    valid_df = parsed_df.filter(isnull("fault")).select("transaction_id", "line_id")
    occurrences_df = valid_df.withColumn("loaded_line", lit(None).cast("bigint"))
    if target.exists():
        occurrences_df = stack(
            occurrences_df,
            target.read().selectExpr("transaction_id", "line_id AS loaded_line"),
        )
    duplicate_keys_df = (
        occurrences_df.groupBy("transaction_id")
        .agg(
            coalesce(F.min("loaded_line"), F.min("line_id")).alias("winning_line"),
            count("*").alias("claims"),
        )
        .filter(col("claims") > 1)
    )
    candidates_df = lookup_join(valid_df, duplicate_keys_df, "transaction_id", "inner")
    return materialize(
        candidates_df.filter(col("line_id") != col("winning_line")).select("line_id")
    )
