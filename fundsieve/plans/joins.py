"""Skew-resistant joins that never broadcast a DataFrame of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fundsieve.plans.scratch import checkpoint, materialize_and_count
from fundsieve.plans.sizes import (
    is_broadcastable,
    estimate_partitions_for_rows,
    get_shuffle_partitions,
)

BROADCAST_MAX_ROWS = 50_000
BROADCAST_MAX_BYTES = 16 * 1024 * 1024

# A key is hot if it has at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_SHARE_DENOMINATOR = 200
_HOT_KEY_SAMPLE_FRACTION = 0.02
_MIN_HOT_KEY_ROWS = 1_000

# Salt buckets hash to arbitrary partitions, so an even distribution needs many buckets.
_MIN_SALT_BUCKETS = 256
_SALT_COLUMN = "_salt"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Evaluate ``df`` and mark it for broadcast if it is small; otherwise return it unchanged.

    The optimizer cannot tell that an aggregate of a large table is tiny, and would shuffle the
    large side of the join before finding out. Inputs over the limit fall back to that shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > BROADCAST_MAX_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition).drop(
        *right_aliases.values()
    )


def statistics_join(
    facts: DataFrame, statistics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group ``statistics`` to ``facts`` using null-safe equality.

    The statistics are broadcast if they are small. Otherwise the join is salted, since even a
    high-cardinality key can be heavily skewed.
    """
    maybe_broadcast = broadcast_if_small(statistics)
    if maybe_broadcast is not statistics:
        return null_safe_join(facts, maybe_broadcast, keys)
    key_exprs = {"_keys_hash": xxhash64(*keys), "_keys": struct(*keys)}
    lookup = statistics.withColumns(key_exprs).drop(*keys)
    return lookup_join(
        facts.withColumns(key_exprs), lookup, list(key_exprs), "inner"
    ).drop(*key_exprs)


def prefilter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``facts`` to ``keys`` if this can be done without a shuffle.

    This is only an optimization before an exact join on the same keys. If ``keys`` is too large
    to broadcast, ``facts`` is returned unfiltered.
    """
    return (
        facts.join(keys, keys.columns, "left_semi") if is_broadcastable(keys) else facts
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, with enough rows to overload a single task.

    They are estimated from a sample, which affects only a join's partitioning, never its result.
    """
    if is_broadcastable(df):
        return []
    counts = (
        df.select(key)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("rows"), grouping(key).alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + _HOT_KEY_SHARE_DENOMINATOR)
    )
    return [
        row[key]
        for row in counts[1:]
        if row["rows"] * _HOT_KEY_SHARE_DENOMINATOR >= counts[0]["rows"]
    ]


def observe_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, Callable[[], list]]:
    """Return the observed DataFrame and a function that gets its hot keys after an action runs.

    This needs no extra scan, which suits loops whose hot keys change with each iteration.
    """
    observation = Observation()
    top_k = expr(
        f"approx_top_k({key}, {_HOT_KEY_SHARE_DENOMINATOR}, {5 * _HOT_KEY_SHARE_DENOMINATOR})"
    )
    observed = df.observe(observation, top_k.alias("top"), F.count("*").alias("rows"))

    def get_hot_keys() -> list:
        min_rows = max(
            observation.get["rows"] / _HOT_KEY_SHARE_DENOMINATOR, _MIN_HOT_KEY_ROWS
        )
        return [value for value, count in observation.get["top"] if count >= min_rows]

    return observed, get_hot_keys


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``lookup`` (few rows per key), handling key skew.

    Spark broadcasts a lookup that is under the session's broadcast threshold. Otherwise the join
    is salted: fact rows with a hot first key are salted by input partition, and the matching
    lookup rows are replicated to every salt bucket. If ``facts`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_values = (
        []
        if is_broadcastable(lookup)
        else hot_keys(facts if keys_like is None else keys_like, keys[0])
    )
    return salted_join(facts, lookup, keys, hot_values, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot: Sequence, how: str
) -> DataFrame:
    """Join like :func:`lookup_join`, using known ``hot`` values of the first join key."""
    _validate_lookup_join_type(how)
    if not hot:
        return facts.join(lookup, keys, how)

    salter = _KeySalter(
        keys[0], hot, max(get_shuffle_partitions(facts.sparkSession), _MIN_SALT_BUCKETS)
    )
    salted_facts = salter.spread(facts, by=spark_partition_id())
    return salted_facts.join(salter.copied(lookup), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def partitioned_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence,
    width: int,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`salted_join`, using a shuffle hash join over ``width`` partitions.

    Each task holds only its partition of ``lookup`` and streams the facts without sorting them.
    Nothing is broadcast, since files under the broadcast threshold can hold millions of rows.
    """
    _validate_lookup_join_type(how)
    salter = _KeySalter(key, hot, max(width, _MIN_SALT_BUCKETS))
    salted_facts = salter.spread(facts, by=spark_partition_id()).repartition(
        width, key, _SALT_COLUMN
    )
    salted_lookup = salter.copied(lookup).repartition(width, key, _SALT_COLUMN)
    return salted_facts.join(
        salted_lookup.hint("shuffle_hash"), [key, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def partitioned_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    hot: Sequence,
    width: int,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, in ``width`` partitions hashed on the first key.

    A plain ``groupBy`` would buffer nearly every input row in its partial aggregation hash table.
    The ``hot`` values of the first key are salted and pre-aggregated, so ``agg_exprs`` must be
    valid when reapplied to their own output, as sum and max are.
    """
    key = keys[0]
    if hot:
        salted = _KeySalter(key, hot, max(width, _MIN_SALT_BUCKETS)).spread(
            rows, by=spark_partition_id()
        )
        rows = (
            salted.repartition(width, key, _SALT_COLUMN)
            .groupBy(*keys, _SALT_COLUMN)
            .agg(*agg_exprs)
        )
    return rows.repartition(width, key).groupBy(*keys).agg(*agg_exprs)


@contextmanager
def repeated_lookups(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` to a lookup, for repeated use in a loop.

    The fact rows must be distinct. They are checkpointed, salted, partitioned and cached once, so
    each join shuffles only its lookup and needs no sort.
    """
    observed, get_hot_keys = observe_hot_keys(facts, key)
    facts, row_count = materialize_and_count(checkpoint, observed)
    with cached_facts(facts, key, get_hot_keys(), row_count) as join:
        yield join


@contextmanager
def cached_facts(
    facts: DataFrame, key: str, hot: Sequence, rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`repeated_lookups`, for materialized facts with known hot keys and row count."""
    num_partitions = estimate_partitions_for_rows(facts.sparkSession, rows)
    salter = _KeySalter(key, hot, max(num_partitions, _MIN_SALT_BUCKETS))
    salted_facts = salter.spread(facts, by=xxhash64(*facts.columns))
    cached_df = salted_facts.repartition(num_partitions, key, _SALT_COLUMN).persist()

    def join(lookup: DataFrame) -> DataFrame:
        return cached_df.join(
            salter.copied(lookup).hint("shuffle_hash"), [key, _SALT_COLUMN]
        ).drop(_SALT_COLUMN)

    try:
        yield join
    finally:
        cached_df.unpersist()


@contextmanager
def cached_lookup(
    lookup: DataFrame, key: str, hot: Sequence, rows: int
) -> Iterator[Callable[[DataFrame, DataFrame], DataFrame]]:
    """Yield a function that joins up to ``rows`` fact rows to ``lookup`` and to its changes.

    The lookup is partitioned and cached once, so a loop that updates few of its rows shuffles only
    the changes and the facts. The change columns are null for unchanged keys.
    """
    num_partitions = estimate_partitions_for_rows(lookup.sparkSession, rows)
    join_keys = [key, _SALT_COLUMN]
    salter = _KeySalter(key, hot, max(num_partitions, _MIN_SALT_BUCKETS))
    cached_df = salter.copied(lookup).repartition(num_partitions, *join_keys).persist()

    def join(facts: DataFrame, changes: DataFrame) -> DataFrame:
        salted_facts = salter.spread(facts, by=xxhash64(*facts.columns))
        matched = cached_df.join(salted_facts.hint("shuffle_hash"), join_keys)
        return matched.join(
            salter.copied(changes).hint("shuffle_hash"), join_keys, "left"
        ).drop(_SALT_COLUMN)

    try:
        yield join
    finally:
        cached_df.unpersist()


def _validate_lookup_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot keep unmatched lookup rows: {how}")


class _KeySalter(NamedTuple):
    """Splits the ``hot`` values of a join ``key`` across ``width`` salt buckets."""

    key: str
    hot: Sequence
    width: int

    def spread(self, facts: DataFrame, by: Column) -> DataFrame:
        is_hot = col(self.key).isin(list(self.hot)) | isnull(self.key)
        salt = pmod(by, lit(self.width)).cast("int")
        return facts.withColumn(_SALT_COLUMN, when(is_hot, salt).otherwise(0))

    def copied(self, lookup: DataFrame) -> DataFrame:
        max_salt = when(col(self.key).isin(list(self.hot)), self.width - 1).otherwise(0)
        return lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
