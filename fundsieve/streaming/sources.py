"""Streaming sources backed by Parquet files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsieve.sources.filesystem import Folder
from fundsieve.sources.tables import SnapshotTable
from fundsieve.sources.warehouse import Warehouse

_MAX_FILES = 1_000
_MAX_ROWS_PER_FILE = 250_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_delivery: int = _MAX_FILES,
) -> DataFrame:
    """Stream Parquet files from ``folder``, at most ``files_per_delivery`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_delivery
    )
    return reader.parquet(folder)


def replay_table(
    warehouse: Warehouse, name: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream for a backfill, targeting ``num_batches`` micro-batches.

    A directory table is read in place, and a restarted job picks up newly added files. A
    single-file table is split into smaller files under ``folder`` on the first run only.
    """
    table = warehouse.table(name)
    source_path = warehouse.path(name)
    if Folder(warehouse.spark, source_path).is_file():
        staging_table = SnapshotTable(warehouse.spark, f"{folder}/{name}", table.schema)
        if not staging_table.exists():
            rows_per_file = min(ceil(table.count() / num_batches), _MAX_ROWS_PER_FILE)
            staging_table.replace(table, maxRecordsPerFile=rows_per_file)
        table = staging_table.read()
        source_path = staging_table.location()
    files_per_trigger = max(ceil(len(table.inputFiles()) / num_batches), 1)
    return read_file_stream(
        warehouse.spark, source_path, table.schema, min(files_per_trigger, _MAX_FILES)
    )
