"""Column expressions for formatting human-readable text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, when


def format_currency(amount: Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``-$7.05`` regardless of locale, preserving nulls."""
    return concat(
        when(amount < 0, "-$").otherwise("$"), format_number(F.abs(amount), 2)
    )


def map_lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )
