from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.functions.dates import (
    parse_iso_date,
    padded_month_name,
    tenure_years,
    utc_date,
)
from snapmart.functions.numbers import percent, rounded_percent, round_to_cents
from snapmart.operators.totals import alias_expressions
from snapmart.rules import SNAPSHOT_DATE
from tests.support.compare import collect_rows


def evaluate_column(spark, column, **inputs):
    """Evaluate a column expression on a single row built from named SQL expressions."""
    return spark.range(1).select(alias_expressions(inputs)).select(column).first()[0]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = ["2021-02-29", "0000-01-01", "2020-1-05", " 2020-01-05", "2020-01-05\n"]
    invalid += ["2020", ""]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    assert dict(collect_rows(df.select("text", parse_iso_date("text")))) == {
        **{text: date.fromisoformat(text) for text in valid},
        **dict.fromkeys(invalid),
    }


def test_tenure_matches_exact_rounding_over_a_century(spark):
    hire_date_expr = f"DATE '{SNAPSHOT_DATE}' - int(id) AS hired"
    df = spark.range(-4_000, 36_525).selectExpr("id", hire_date_expr)
    for day_count, tenure in collect_rows(
        df.select("id", tenure_years("hired", SNAPSHOT_DATE))
    ):
        assert tenure == (day_count / Decimal("365.25")).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )


def test_month_names_are_padded_to_nine_characters(spark):
    assert (
        evaluate_column(spark, padded_month_name("day"), day="DATE '2020-05-01'")
        == "May      "
    )


@pytest.mark.parametrize("day", ["2026-07-01", "1969-12-31"])
def test_utc_date_ignores_session_time_zone(any_spark, day):
    timestamp_expr = f"TIMESTAMP '{day} 00:30:00Z'"
    assert evaluate_column(
        any_spark, utc_date("at"), at=timestamp_expr
    ) == date.fromisoformat(day)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 400, "0.2"),
        (3, 400, "0.8"),
        (10**12 + 1, 4 * 10**14, "0.3"),
        (1, 1, "100.0"),
    ],
)
def test_rounded_percent_rounds_half_to_even(spark, part, whole, expected):
    assert evaluate_column(
        spark, rounded_percent("a", "b"), a=part, b=whole
    ) == Decimal(expected)


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate_column(spark, percent("a", "b"), a=0, b=0) is None


def test_half_cent_rounds_up_despite_floating_point_error(spark):
    assert evaluate_column(
        spark, round_to_cents("x"), x="(2.02D + 5.01D) / 2"
    ) == Decimal("3.52")


@pytest.mark.parametrize("start", [-99_999_999_990, -50_000, 99_999_899_990])
def test_round_to_cents_matches_decimal_rounding_for_thousandths(spark, start):
    amounts_df = spark.range(start, start + 100_001).selectExpr("id * 0.001 AS exact")
    mismatches_df = amounts_df.where(
        round_to_cents("double(exact)") != F.round("exact", 2)
    )
    assert mismatches_df.isEmpty()
