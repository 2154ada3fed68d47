"""Helpers for creating DataFrames and combining them without joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, first, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    unioned = stack(*summaries)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def row_count(frame: DataFrame, name: str) -> DataFrame:
    """Return a single-row DataFrame with the row count of ``frame`` in column ``name``."""
    return frame.agg(count("*").alias(name))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals or column expressions."""
    base_df = spark.range(1, numPartitions=1)
    return base_df.select(*(lit(value).alias(name) for name, value in values.items()))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` on the driver for reuse. Use only when a parameter bounds its size."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition by ``unique_key`` if there are fewer input files than cores.

    The shuffle only pays off before expensive per-row work, such as parsing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if len(df.inputFiles()) < parallelism
        else df
    )
