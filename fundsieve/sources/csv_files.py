"""Read and write CSV datasets with headers so that any text round-trips losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fundsieve.errors import InputError
from fundsieve.schemas import BOOLEAN, TEXT, record
from fundsieve.sources.filesystem import Folder

# RFC 4180 quoting, with no trimming and no other special characters.
_CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# An explicit line separator stops the reader from normalizing carriage returns in quoted fields.
_LINE_END = "\n"

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, dataset: str) -> None:
    """Write ``df`` to the dataset's subfolder, overwriting any previous or partial export.

    Booleans are written as ``True`` and ``False``, dates as yyyy-MM-dd, and nulls as empty fields.
    """
    bool_cols = [field.name for field in df.schema if field.dataType == BOOLEAN]
    formatted_cols = {
        name: when(col(name), "True").when(~col(name), "False") for name in bool_cols
    }
    (
        df.withColumns(formatted_cols)
        .write.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
        .csv(f"{folder}/{dataset}", mode="overwrite", header=True, lineSep=_LINE_END)
    )


def read_csv_typed(
    spark: SparkSession, folder: str, dataset: str, schema: StructType
) -> DataFrame:
    """Read an exported dataset with an explicit schema, failing on a header or type mismatch."""
    return _read(spark, folder, dataset, schema=schema)


def read_csv_inferred(
    spark: SparkSession, folder: str, dataset: str, target: StructType
) -> DataFrame:
    """Read CSV files with schema inference and conform their columns by name to ``target``.

    Incorrect inference loses data: digit-only ids drop their leading zeros and amounts become
    floating point. A column whose inferred type differs from the target type is therefore read
    as a string and then cast. Values that cannot be cast become null.
    """
    inferred_schema = _read(spark, folder, dataset, inferSchema=True).schema
    missing_cols = [name for name in target.names if name not in inferred_schema.names]
    if missing_cols:
        raise InputError(
            f"CSV dataset {dataset} in {folder} lacks: {', '.join(missing_cols)}"
        )
    read_schema = record(
        **{f.name: f.dataType if f in target.fields else TEXT for f in inferred_schema}
    )
    df = _read(spark, folder, dataset, schema=read_schema)
    return df.select(*(col(f.name).try_cast(f.dataType).alias(f.name) for f in target))


def _read(
    spark: SparkSession, folder: str, dataset: str, **options: object
) -> DataFrame:
    """Read the dataset's export subfolder, or fall back to ``DATASET.csv`` with any line ending."""
    reader = spark.read.options(**_READ_OPTIONS)
    location = Folder(spark, folder)
    if location.holds(dataset):
        return reader.csv(f"{folder}/{dataset}", lineSep=_LINE_END, **options)
    if location.holds(f"{dataset}.csv"):
        return reader.csv(f"{folder}/{dataset}.csv", **options)
    raise InputError(f"CSV dataset {dataset} was not found in {folder}")
