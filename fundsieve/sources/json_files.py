"""Readers for JSON Lines files and JSON documents that contain one array of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    sha2,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from fundsieve.errors import InputError
from fundsieve.functions.dates import parse_iso_date
from fundsieve.schemas import BASE_DATASETS, BOOLEAN, DATE, TEXT, record
from fundsieve.sources.filesystem import Folder
from fundsieve.sources.warehouse import Book

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_tables(spark: SparkSession, folder: str) -> Book:
    """Read the three base tables from JSON files with their declared schemas.

    ``NAME.json`` is a file, or a folder of files, each containing one array of records.
    ``NAME.jsonl`` has one record per line and is the better choice for large tables because
    it is splittable across tasks. Any malformed record fails the read.
    """

    def read_dataset(dataset: str, schema: StructType) -> DataFrame:
        for suffix in ("jsonl", "json"):
            if Folder(spark, folder).holds(f"{dataset}.{suffix}"):
                path = f"{folder}/{dataset}.{suffix}"
                return spark.read.json(
                    path, schema, multiLine=suffix == "json", mode="FAILFAST"
                )
        raise InputError(f"JSON dataset {dataset} was not found in {folder}")

    return Book(
        **{
            dataset: read_dataset(dataset, schema)
            for dataset, schema in BASE_DATASETS.items()
        }
    )


def parse_assets(
    assets_df: DataFrame, datasets: Sequence[str] = tuple(BASE_DATASETS)
) -> DataFrame:
    """Parse stored JSON documents of the given datasets in one pass.

    Return one row per record, with ``asset_id``, ``dataset``, ``rejected``, ``record_no`` and the
    datasets' schema fields. An asset without records yields one row with a null ``record_no``.
    It is ``rejected`` if it belongs to another dataset or is not one complete array of objects.
    A field that is missing or has the wrong JSON type becomes null.
    """
    field_types = {
        field.name: field.dataType for name in datasets for field in BASE_DATASETS[name]
    }
    variant_schema = record(**dict.fromkeys([*field_types, "_seal"], VariantType()))
    # ``from_json`` accepts a single object as an array and ignores trailing text. To reject both,
    # wrap the document in a two-element array ending in its checksum, a sentinel it cannot forge.
    checksum = sha2("json_text", 256)
    parsed_pair = from_json(
        concat(lit("["), col("json_text"), lit(',[{"_seal":"'), checksum, lit('"}]]')),
        ArrayType(ArrayType(variant_schema)),
        _STRICT_JSON_OPTIONS,
    )
    records = get("pair", 0)
    checksum_matches = get(get("pair", 1), 0)["_seal"].try_cast(TEXT) == checksum
    is_valid = (array_size("pair") == 2) & checksum_matches & ~exists(records, isnull)
    return (
        assets_df.withColumn("pair", when(col("dataset").isin(*datasets), parsed_pair))
        .select("asset_id", "dataset", when(is_valid, records).alias("records"))
        .withColumn("rejected", isnull("records"))
        .select("asset_id", "dataset", "rejected", posexplode_outer("records"))
        .select(
            "asset_id",
            "dataset",
            "rejected",
            (col("pos") + 1).alias("record_no"),
            *(
                _cast_json_value(col(f"col.{name}"), dtype).alias(name)
                for name, dtype in field_types.items()
            ),
        )
    )


def get_asset_records(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's typed records from :func:`parse_assets`, with lineage columns."""
    return parsed_df.filter(
        (col("dataset") == dataset) & col("record_no").isNotNull()
    ).select("asset_id", "record_no", *BASE_DATASETS[dataset].names)


def rejected_assets(parsed_df: DataFrame) -> DataFrame:
    """Return the assets that :func:`parse_assets` rejected."""
    return parsed_df.filter("rejected").select("asset_id", "dataset")


def _cast_json_value(value: Column, dtype: DataType) -> Column:
    """Cast a variant value to ``dtype``, returning null if its JSON type is incompatible."""
    json_type = schema_of_variant(value)
    if dtype in (TEXT, DATE):
        text = when(json_type == "STRING", value.try_cast(TEXT))
        return parse_iso_date(text) if dtype == DATE else text
    is_compatible = (
        json_type == "BOOLEAN"
        if dtype == BOOLEAN
        else ~json_type.isin("STRING", "BOOLEAN")
    )
    return when(is_compatible, value.try_cast(dtype))
