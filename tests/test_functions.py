"""Tests for rounding, date and text helpers, and policy configuration."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fundsieve import Policy
from fundsieve.functions.arithmetic import mean_amount, rounded_ratio
from fundsieve.functions.dates import parse_iso_date, quarter_ends, utc_date
from fundsieve.functions.text import format_currency
from tests.tables import MAX_AMOUNT, Make, amounts, day, make_utc_timestamp


def evaluate(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


@pytest.mark.parametrize("scale", [1, 2, 4])
def test_rounded_ratio_is_exact(spark, scale):
    rng = Random(scale)
    pairs = [
        (rng.randint(-4000, 4000), rng.choice([2, 8, 40, 64, 333])) for _ in range(300)
    ]
    just_under_half = (5 * 10 ** (16 - scale) - 1, 10**17)
    pairs.append(just_under_half)

    def compute_expected_ratio(numerator, denominator):
        unscaled = floor(
            abs(Fraction(numerator, denominator)) * 10**scale + Fraction(1, 2)
        )
        return Decimal(unscaled if numerator >= 0 else -unscaled).scaleb(-scale)

    df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["a", "b"]))
    assert evaluate(df, rounded_ratio(col("a"), col("b"), scale)) == [
        compute_expected_ratio(*pair) for pair in pairs
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        (["0.01", "0.02"], Decimal("0.02")),
        (["-0.01", "-0.02", None], Decimal("-0.02")),
        ([MAX_AMOUNT] * 20, MAX_AMOUNT),
        ([None], None),
    ],
)
def test_mean_amount(make, values, mean):
    assert evaluate(make.transactions(*amounts(*values)), mean_amount()) == [mean]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(make):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-3-03",
        " 2025-03-03",
        "2025-03-03\n",
        "20250303",
        None,
    ]
    batches_df = make.batches(*({"transaction_date": text} for text in date_strings))
    assert (
        evaluate(batches_df, parse_iso_date(col("transaction_date")))
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    feed_df = Make(session).table(
        "txn_feed",
        {"posted_at": make_utc_timestamp(5, 0)},
        {"posted_at": make_utc_timestamp(5, 23)},
    )
    assert evaluate(feed_df, utc_date("posted_at")) == [day(5), day(5)]


def test_quarter_ends():
    assert [str(end) for end in quarter_ends(2024)] == [
        "2024-03-31",
        "2024-06-30",
        "2024-09-30",
        "2024-12-31",
    ]


def test_format_currency(make):
    transactions_df = make.transactions(
        *amounts("1234.5", 0, "-7.05", None, MAX_AMOUNT)
    )
    assert evaluate(transactions_df, format_currency(col("amount_cad"))) == [
        "$1,234.50",
        "$0.00",
        "-$7.05",
        None,
        "$9,999,999,999,999,999.99",
    ]


def test_policy_from_json_preserves_decimal_precision():
    policy = Policy.from_json('{"lower_fence": 1.1, "analysts": ["Kim"]}')
    assert policy == Policy(lower_fence=Decimal("1.1"), analysts=("Kim",))


@pytest.mark.parametrize(
    "text", ['{"treshold": 1}', '{"window_days": 0}', '{"analysts": []}']
)
def test_policy_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Policy.from_json(text)
