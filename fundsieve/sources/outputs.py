"""Publish report outputs as snapshot tables, individually or as a group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import create_single_row_df
from fundsieve.sources.tables import SnapshotTable


def publish(rows: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Replace the snapshot table in ``folder`` with ``rows`` and return the stored table."""
    return SnapshotTable(rows.sparkSession, folder, file_format=file_format).replace(
        rows
    )


def publish_all(parts: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish each DataFrame to ``folder/<name>`` concurrently and return the stored tables."""
    spark = next(iter(parts.values())).sparkSession
    write_tasks = (
        partial(publish, df, f"{folder}/{name}") for name, df in parts.items()
    )
    return dict(zip(parts, run_together(spark, *write_tasks)))


def publish_manifest(
    spark: SparkSession, folder: str, names: Iterable[str], **metadata: object
) -> None:
    """Write a manifest that pins the latest versions of the named snapshot tables in ``folder``.

    The manifest is one JSON record under ``published``, with ``metadata`` and each table's Parquet
    path. Its readers see a consistent set of tables from one run, even after later runs have begun.
    """
    paths = {
        name: SnapshotTable(spark, f"{folder}/{name}").location() for name in names
    }
    relative_paths = {
        name: path.removeprefix(f"{folder}/") for name, path in paths.items()
    }
    publish(
        create_single_row_df(spark, **metadata, **relative_paths),
        f"{folder}/published",
        "json",
    )


def read_published_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[DataFrame]:
    """Read the table versions pinned by the last successful :func:`publish_manifest` call."""
    manifest = (
        SnapshotTable(spark, f"{folder}/published", file_format="json").read().first()
    )
    return [spark.read.parquet(f"{folder}/{manifest[name]}") for name in names]
