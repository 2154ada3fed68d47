"""Strict parsing of raw CSV lines, to detect errors that Spark's reader would silently repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)
from pyspark.sql.types import StructType

from fundsieve.functions.dates import parse_iso_date
from fundsieve.schemas import MONEY, TRANSACTIONS

# An RFC 4180 field. Possessive quantifiers keep the match linear on text of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_AMOUNT_PATTERN = r"\A[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def parse_transaction_lines(lines_df: DataFrame) -> DataFrame:
    """Add the nine typed transaction columns and a ``fault`` column to each non-header line.

    ``fault`` is the first of ``malformed``, ``missing_id``, ``bad_date``, ``bad_amount`` and
    ``missing_type`` that applies, or null for a valid line. Empty fields become null.
    """
    amount = col("amount_cad")
    flag = col("is_flagged")
    typed_df = _parse_fields(
        lines_df.filter(col("line_no") != 1), TRANSACTIONS
    ).withColumns(
        {
            "transaction_date": parse_iso_date(col("transaction_date")),
            "amount_cad": when(amount.rlike(_AMOUNT_PATTERN), amount.try_cast(MONEY)),
            "is_flagged": when(
                flag.rlike(r"(?i)\A(true|false)\z"), flag.try_cast("boolean")
            ),
        }
    )
    error_code = (
        when(~col("well_formed"), "malformed")
        .when(isnull("transaction_id"), "missing_id")
        .when(isnull("transaction_date"), "bad_date")
        .when(amount.isNull() | (amount <= 0), "bad_amount")
        .when(isnull("transaction_type"), "missing_type")
    )
    return typed_df.withColumn("fault", error_code).drop("well_formed")


def _parse_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split ``raw_line`` into one string column per schema field and add a ``well_formed`` flag."""
    line, fields = col("raw_line"), col("fields")
    split_expr = when(
        line.contains('"'),
        regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1),
    ).otherwise(split(line, ","))
    # Text outside any field, such as a stray quote, makes the rejoined fields differ from the line.
    is_well_formed = (size(fields) == len(schema)) & (array_join(fields, ",") == line)
    string_cols = {
        name: _unquote(get(fields, index)) for index, name in enumerate(schema.names)
    }
    return (
        lines_df.withColumn("fields", split_expr)
        .withColumns({"well_formed": is_well_formed, **string_cols})
        .drop("fields")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
