"""Test each named query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fundsieve.queries import AREAS, build_query_registry, year_end
from fundsieve.queries.presentation import sort_for_display
from fundsieve.queries.sql import get_expected_sql, has_expected_sql
from fundsieve.sources.warehouse import TABLE_SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_matches_sql, get_physical_plan, stored_plans
from tests.tables import write_parquet_file

QUERIES = build_query_registry([*AREAS, year_end])

DISALLOWED_OPERATORS_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# Query the edge-case tables without auto-broadcast, as if they were large, and in a time zone far from UTC.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.shuffle.partitions": "3",
}


def check(session, name, data_dir):
    result = QUERIES[name](session, str(data_dir))
    assert sort_for_display(QUERIES[name], result).columns == result.columns
    assert not DISALLOWED_OPERATORS_PATTERN.search(get_physical_plan(result))
    if has_expected_sql(name):
        assert_matches_sql(result, get_expected_sql(name), data_dir)
    else:
        result.collect()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, data_root, tmp_path_factory):
    """Check the selected queries concurrently to hide latency, yielding futures by query name."""
    session, data_dir = spark.newSession(), tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        data_dir = data_root / "sf0.01"
    elif request.param == "awkward":
        write_edge_case_tables(data_dir)
        for key, value in NON_DEFAULT_SPARK_CONF.items():
            session.conf.set(key, value)
    else:
        for table in TABLE_SCHEMAS:
            write_parquet_file(data_dir / f"{table}.parquet", table, [])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    pool = ThreadPoolExecutor(max_workers=6)
    with stored_plans() as plans:
        yield {
            name: pool.submit(check, session, name, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)
    for plan in plans:
        assert not DISALLOWED_OPERATORS_PATTERN.search(plan), plan


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
