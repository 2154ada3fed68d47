"""Detect recurring payments, such as weekly payroll, to distinguish them from structuring.

To avoid comparing every pair of a customer's payments, amounts are bucketed into bands 15 percent
wide. A payment's tolerance range spans at most three bands and includes a boundary of each band it
overlaps, so the daily min and max of a band are enough to tell whether it has a matching amount.

Payments with the same customer and type are compared in one task after a single shuffle. Only hot
customers, with too many rows for one task, are partitioned by band and day and matched with a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    exists,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from fundsieve.functions.arithmetic import null_to_false, or_zero
from fundsieve.functions.rules import is_structuring_hit
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import hot_keys, lookup_join
from fundsieve.plans.scratch import materialize_and_count, materialize
from fundsieve.plans.sizes import estimate_partitions_for_tables
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL

# Min and max days between payments for each cadence, and the allowed relative change in amount.
CADENCES = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (28, 31)}
_AMOUNT_TOLERANCE = Decimal("0.1")

_MIN_GAP_DAYS = min(min_gap for min_gap, _ in CADENCES.values())
_LOOKAHEAD_DAYS = max(max_gap for _, max_gap in CADENCES.values())
_BAND_RATIO = 1.15
_PAYER_KEYS = ("customer_id", "transaction_type")
_CELL_KEYS = (*_PAYER_KEYS, "band", "day")
_PAYMENT_KEYS = (*_PAYER_KEYS, "cadence", "day", "amount_cad")


def recurring_payments(
    transactions: DataFrame, min_payments: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each series of at least ``min_payments`` payments that recur at the same cadence.

    A payment is a distinct customer, type, date and positive amount. Its successor is the earliest
    later payment with the same customer and type and an amount within ten percent. Same-day ties go
    to the closest amount, then the smaller. A series starts at a payment with no predecessor at
    that cadence, and multiple series may converge.
    """
    projected = transactions.select(
        *_PAYER_KEYS, unix_date("transaction_date").cast("long"), "amount_cad"
    )
    payments = (
        projected.toDF(*_PAYER_KEYS, "day", "amount_cad")
        .filter("amount_cad > 0")
        .dropna()
    )

    is_hot_key = col("customer_id").isin(hot_keys(payments, "customer_id"))
    skewed = materialize(_with_amount_band(payments.filter(is_hot_key).distinct()))
    # Triple the partition count, as each task sorts its payments once for each of three bands.
    unskewed = materialize(
        _find_candidate_payments(
            payments.filter(~is_hot_key),
            3 * estimate_partitions_for_tables(transactions),
        )
    )
    due = stack(
        materialize(_find_next_recurrences(skewed)),
        unskewed.filter(isnotnull("cadence")),
    )
    successors = stack(skewed, unskewed.filter("may_follow").select(*skewed.columns))
    steps = materialize(_steps(successors, due))

    is_hit = is_structuring_hit(policy).cast("long")
    paths = _extend_paths(
        steps.withColumns(
            {"payments": lit(1), "total": col("amount_cad"), "hits": is_hit}
        )
    )
    paths_by_origin = _key_by_origin(paths.filter(col("payments") + 1 >= min_payments))
    return _salted_lookup_join(
        paths_by_origin,
        steps.select(*_PAYMENT_KEYS).distinct(),
        _PAYMENT_KEYS,
        "left_anti",
    ).select(
        *_PAYER_KEYS,
        date_from_unix_date("day").alias("first_date"),
        col("amount_cad").alias("first_amount"),
        "cadence",
        date_from_unix_date("path.day").alias("last_date"),
        (col("path.payments") + 1).cast("long").alias("payments"),
        (col("path.total") + col("amount_cad")).cast(MONEY_TOTAL).alias("total_amount"),
        (col("path.hits") + is_hit).alias("near_threshold_payments"),
    )


def _find_candidate_payments(payments: DataFrame, width: int) -> DataFrame:
    """Return distinct payments that may be in a series, with nullable ``next_day`` and ``cadence``.

    Every window's partition keys include the payer keys, so one shuffle into ``width`` partitions
    is enough. ``may_follow`` marks the only possible successors: payments preceded by a recent one
    in the same or an adjacent band.
    """
    amount = col("amount_cad")
    day = col("day")
    is_cell_min = isnull("below")
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy(amount)
    full_cell_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cell = when(is_cell_min, struct(day, amount.alias("least"), "most"))
    may_follow = day - lag(day).over(_payer_day_window()) <= _LOOKAHEAD_DAYS
    candidates = (
        _with_amount_band(payments.repartition(width, *_PAYER_KEYS))
        .withColumns(
            {
                "below": lag(amount).over(cell_window),
                "most": F.max(amount).over(full_cell_window),
            }
        )
        .filter(~amount.eqNullSafe(col("below")))
        .withColumn("seen_from", _explode_adjacent_bands())
        .filter(is_cell_min | expr("seen_from = band"))
        .withColumns({"ahead": _collect_lookahead(cell), "may_follow": may_follow})
        .filter("seen_from = band")
        .filter("size(ahead) > 0 OR may_follow")
    )
    return _with_cadence(candidates, "may_follow")


def _find_next_recurrences(payments: DataFrame) -> DataFrame:
    """Return payments whose gap to the ``next_day`` with a matching amount fits a ``cadence``.

    A cell (payer, band and day) that matches both the min and max amount of another matches every
    amount in between. If it occurs too soon for any cadence, none of the earlier cell's payments
    can qualify, so that cell is pruned before the join.
    """

    def matches_before_min_gap(cell: Column) -> Column:
        is_below_min_gap = cell["day"] - col("day") < _MIN_GAP_DAYS
        return (
            is_below_min_gap
            & _cell_matches_amount(cell, "least")
            & _cell_matches_amount(cell, "most")
        )

    cells = (
        payments.groupBy(*_CELL_KEYS)
        .agg(F.min("amount_cad").alias("least"), F.max("amount_cad").alias("most"))
        .withColumn("seen_from", _explode_adjacent_bands())
        .withColumn("ahead", _collect_lookahead(struct("day", "least", "most")))
        .filter("seen_from = band AND size(ahead) > 0")
        .filter(~exists("ahead", matches_before_min_gap))
        .select(*_CELL_KEYS, "ahead")
    )
    return _with_cadence(
        _salted_lookup_join(payments, cells, _CELL_KEYS, "inner")
    ).filter(isnotnull("cadence"))


def _with_amount_band(payments: DataFrame) -> DataFrame:
    """Add the logarithmic amount ``band``, which is cheaper to compute than to shuffle."""
    return payments.withColumn("band", floor(log(_BAND_RATIO, "amount_cad")))


def _with_cadence(payments: DataFrame, *kept: str) -> DataFrame:
    """Add ``next_day``, the first day in ``ahead`` with a matching amount, and its ``cadence``."""
    matching_cells = F.filter(
        "ahead", lambda cell: _cell_matches_amount(cell, "amount_cad")
    )
    next_day = array_min(matching_cells["day"]).alias("next_day")
    gap = col("next_day") - col("day")
    cadence = coalesce(
        *(when(gap.between(*gap_range), name) for name, gap_range in CADENCES.items())
    )
    return payments.select(*_CELL_KEYS, "amount_cad", *kept, next_day).withColumn(
        "cadence", cadence
    )


def _steps(payments: DataFrame, due: DataFrame) -> DataFrame:
    """Return the successor of each ``due`` payment, with the predecessor stored in ``origin``.

    Each payment is sorted by amount together with the candidates on its ``next_day``, so only the
    nearest candidate on each side needs to be compared.
    """
    origin = struct("day", "amount_cad").alias("origin")
    amount = col("amount_cad")
    target_cell = (
        col("next_day").alias("day"),
        _explode_adjacent_bands().alias("band"),
    )
    probes = due.select(*_PAYER_KEYS, "cadence", amount, origin, *target_cell)
    candidates = _salted_lookup_join(
        payments, probes.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
    )
    cell_window = Window.partitionBy(*_CELL_KEYS)
    candidate_amount = col("offer")
    nearest_below = F.max(candidate_amount)
    nearest_above = F.min(candidate_amount)
    neighbours = array(
        nearest_below.over(cell_window.orderBy(amount)),
        nearest_above.over(cell_window.orderBy(-amount)),
    )
    return (
        stack(probes, candidates.withColumn("offer", amount))
        .withColumn("sides", neighbours)
        .filter(isnotnull("origin"))
        .withColumn("offer", explode("sides"))
        .filter(_is_within_tolerance(candidate_amount))
        .groupBy(*_PAYER_KEYS, "cadence", "origin", "day")
        .agg(
            min_by(
                candidate_amount,
                struct(F.abs(candidate_amount - amount), candidate_amount),
            ).alias("amount_cad")
        )
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Fully extend each path, keyed by its last payment, doubling its length on each iteration."""
    sum_columns = ("payments", "total", "hits")
    paths, open_count = materialize_and_count(
        materialize, paths.withColumn("is_open", lit(True))
    )
    while open_count:
        extended = _salted_lookup_join(
            paths.filter("is_open"), _key_by_origin(paths), _PAYMENT_KEYS, "left"
        ).withColumns(
            {
                **{
                    name: coalesce(f"path.{name}", name)
                    for name in ("day", "amount_cad")
                },
                **{name: col(name) + or_zero(f"path.{name}") for name in sum_columns},
                "is_open": null_to_false("path.is_open"),
            }
        )
        paths = stack(paths.filter("NOT is_open"), extended.drop("path"))
        paths = paths.withColumn("total", col("total").cast(MONEY_TOTAL))
        paths, open_count = materialize_and_count(
            materialize, paths, where=col("is_open")
        )
    return paths


def _key_by_origin(paths: DataFrame) -> DataFrame:
    """Key each path by its first payment and nest the remaining columns in a ``path`` struct."""
    path = struct("day", "amount_cad", "payments", "total", "hits", "is_open").alias(
        "path"
    )
    return paths.select(*_PAYER_KEYS, "cadence", "origin.*", path)


def _salted_lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: tuple[str, ...], how: str
) -> DataFrame:
    """Run a lookup join that salts hot composite keys rather than every row of a hot customer.

    The hash only selects rows to salt. A short hash is safe because the join also uses the keys.
    """
    facts, lookup = (df.withColumn("key", F.hash(*join_keys)) for df in (facts, lookup))
    return lookup_join(facts, lookup, ["key", *join_keys], how).drop("key")


def _payer_day_window() -> WindowSpec:
    return Window.partitionBy(*_PAYER_KEYS, "seen_from").orderBy("day")


def _collect_lookahead(cell: Column) -> Column:
    return collect_list(cell).over(_payer_day_window().rangeBetween(1, _LOOKAHEAD_DAYS))


def _explode_adjacent_bands() -> Column:
    return explode(sequence(col("band") - 1, col("band") + 1))


def _cell_matches_amount(cell: Column, amount: str) -> Column:
    return _is_within_tolerance(cell["least"], amount) | _is_within_tolerance(
        cell["most"], amount
    )


def _is_within_tolerance(
    candidate_amount: Column, amount: str = "amount_cad"
) -> Column:
    return F.abs(candidate_amount - col(amount)) <= col(amount) * _AMOUNT_TOLERANCE
