"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage and protects it against executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from fundsieve.plans.sizes import estimate_size_bytes, is_broadcastable
from fundsieve.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_SIZE_ESTIMATE = 2**2048
_SCOPE_PROPERTY = "fundsieve.scratch.scope"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It goes when the enclosing :func:`scratch_scope` ends, or else the application.
    """
    root = _get_scratch_root(spark)
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return _create_folder(spark, scope or root, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Use this in long-running sessions.

    DataFrames created in the block may read those tables, so write or collect results before exit.
    """
    sc = spark.sparkContext
    folder = create_scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        Folder(spark, folder).delete()


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table with ``options`` and read it back.

    Downstream reads benefit from column pruning, and the optimizer gets the result's actual size.
    """
    spark = frame.sparkSession
    return _write_table(spark, frame, create_scratch_folder(spark, "stage"), **options)


def materialize_for_join(filtered_df: DataFrame) -> DataFrame:
    """Materialize a filtered result before a join to a large table, unless already broadcastable.

    The optimizer estimates a filtered table at its unfiltered size. Once materialized, the result
    is broadcast if its files are small enough, which avoids shuffling the large table.
    """
    return filtered_df if is_broadcastable(filtered_df) else materialize(filtered_df)


@contextmanager
def temporary_table(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit, for jobs that run indefinitely."""
    folder = create_scratch_folder(spark, "stage")
    try:
        yield _write_table(spark, frame, folder)
    finally:
        Folder(spark, folder).delete()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``frame``, which is cheaper than a table in a loop.

    A checkpoint inherits its plan's size estimate, and iterative self-joins square that estimate
    until planning stalls. If it grows too large, materialize as a table instead to reset it.
    """
    if estimate_size_bytes(frame) > _MAX_SIZE_ESTIMATE:
        return materialize(frame)
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _create_folder(spark, _get_scratch_root(spark), "checkpoints")
        )
    return frame.checkpoint()


def materialize_and_count(
    materialize_fn: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    where: Column | None = None,
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` with ``materialize_fn`` and count rows matching ``where`` in one pass."""
    observation = Observation()
    count_expr = count("*") if where is None else count_if(where)
    materialized = materialize_fn(frame.observe(observation, count_expr.alias("rows")))
    return materialized, observation.get["rows"]


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    path = f"{parent}/fundsieve-{purpose}-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def _write_table(
    spark: SparkSession, frame: DataFrame, folder: str, **options: str
) -> DataFrame:
    frame.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(frame.schema).parquet(f"{folder}/rows")
