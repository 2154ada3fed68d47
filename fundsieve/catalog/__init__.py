"""SQL catalogue of five standard queries that analysts can read, run by name and adapt.

Each query has a full variant and a basic variant with fewer columns or unrounded values. Queries
are written in Spark SQL against the ``customers``, ``transactions`` and ``alerts`` views, with
policy thresholds bound as named parameters.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame

from fundsieve.plans.frames import stack
from fundsieve.plans.ordering import parse_sort_keys, get_top_rows
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.warehouse import Book

PREVIEW_ROWS = 8

# Display sort order for each query; a leading minus means descending.
QUERY_SORT_KEYS = {
    "structuring_suspects": ("-near_threshold_txns", "-total_amount", "customer_id"),
    "structuring_suspects_basic": (
        "-near_threshold_txns",
        "-total_amount",
        "customer_id",
    ),
    "high_risk_jurisdiction": (
        "-total_exposure_cad",
        "customer_id",
        "counterparty_country",
    ),
    "high_risk_jurisdiction_basic": (
        "-total_exposure",
        "customer_id",
        "counterparty_country",
    ),
    "alert_aging": ("assigned_to", "-alert_count", "status"),
    "alert_aging_basic": ("assigned_to", "-alert_count", "status"),
    "pep_exposure": ("-total_volume_cad", "customer_id"),
    "pep_exposure_basic": ("-total_volume_cad", "customer_id"),
    "monthly_trend": ("month", "-total_amount", "transaction_type"),
    "monthly_trend_basic": ("month", "-total_amount", "transaction_type"),
}
QUERY_NAMES = tuple(QUERY_SORT_KEYS)

# Columns each query contributes to the overview: two keys, a count and an amount.
_OVERVIEW_COLUMNS = {
    "structuring_suspects": (
        "customer_id",
        "NULL",
        "near_threshold_txns",
        "total_amount",
    ),
    "high_risk_jurisdiction": (
        "customer_id",
        "counterparty_country",
        "txn_count",
        "total_exposure_cad",
    ),
    "alert_aging": ("assigned_to", "status", "alert_count", "total_amount"),
    "pep_exposure": ("customer_id", "NULL", "total_transactions", "total_volume_cad"),
    "monthly_trend": ("month", "transaction_type", "txn_count", "total_amount"),
}


def register_temp_views(tables: Book) -> None:
    """Register the base tables as temporary views in their Spark session."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)


def load_query_sql(name: str) -> str:
    """Load a query's SQL, replacing ``full_form`` in a basic variant with the full query."""
    if name not in QUERY_NAMES:
        raise ValueError(
            f"unknown query {name!r}; the catalogue has: {', '.join(QUERY_NAMES)}"
        )
    sql = files(__name__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    if name.endswith("_basic"):
        return sql.replace(
            "full_form", f"(\n{load_query_sql(name.removesuffix('_basic'))})"
        )
    return sql


def run_named_sql(
    name: str, tables: Book, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run a catalogue query and return all rows."""
    # A parameter marker binds a single value, so expand the list into one marker per country.
    country_params = {
        f"country_{i}": country for i, country in enumerate(policy.high_risk_countries)
    }
    markers = ", ".join(f":{marker}" for marker in country_params) or "NULL"
    sql = load_query_sql(name).replace(":high_risk_countries", markers)
    register_temp_views(tables)
    parameters = {
        "threshold": policy.reporting_threshold,
        "band": policy.structuring_band,
        "min_hits": policy.structuring_min_hits,
        "large_amount": policy.large_amount,
        **country_params,
    }
    return tables.transactions.sparkSession.sql(sql, args=parameters)


def preview_named_sql(
    name: str,
    tables: Book,
    num_rows: int = PREVIEW_ROWS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top ``num_rows`` rows of a catalogue query, numbered by ``row_no``."""
    return get_top_rows(
        run_named_sql(name, tables, policy),
        parse_sort_keys(QUERY_SORT_KEYS[name]),
        num_rows,
    )


def build_overview(
    tables: Book, num_rows: int = PREVIEW_ROWS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Union the previews of the five full queries under a common schema."""
    return stack(
        *(
            preview_named_sql(name, tables, num_rows, policy)
            .selectExpr(f"'{name}'", "row_no", *columns)
            .toDF("query_name", "row_no", "key_1", "key_2", "row_count", "amount")
            for name, columns in _OVERVIEW_COLUMNS.items()
        )
    )
