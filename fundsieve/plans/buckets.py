"""Bucketing of values by constant boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def constant_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    values_json = json.dumps([str(value) for value in values])
    return from_json(lit(values_json), "array<string>").cast(ArrayType(element_type))


def with_bucket(
    df: DataFrame, column: str, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ``boundaries`` at or below ``column``, or 0 if it is null.

    Boundaries must be ascending and match the column's type. Each projection is one binary search
    step, so a thousand boundaries take ten comparisons per row and remain eligible for codegen.
    """
    value = col(column)
    bucket_index = col(output_col)
    boundary_array = constant_array(boundaries, df.schema[column].dataType)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        step = 2**power
        meets_boundary = get(boundary_array, bucket_index + (step - 1)) <= value
        df = df.withColumn(
            output_col, bucket_index + when(meets_boundary, step).otherwise(0)
        )
    return df
