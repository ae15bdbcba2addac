"""Tests for quantiles, ranks and outlier trimming against sort-based Python references."""

import math
import random
from bisect import bisect_left
from decimal import Decimal
from fractions import Fraction

import pytest

from snapmart.operators.distributions import histogram
from snapmart.operators.quantiles import EXTREMES, MEDIAN, QUARTILES, quantiles
from snapmart.operators.ranks import with_ranks
from snapmart.operators.sketches import estimated_profile, estimated_quantiles
from snapmart.operators.trimming import trim_outliers
from tests.support.compare import assert_same_rows, collect_rows

PROBABILITIES = {**EXTREMES, **QUARTILES, "p90": 0.9}


def exact_quantile(values, p):
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(str(p)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    cents = {
        "spread": [rng.randint(-(10**10) + 1, 10**10 - 1) for _ in range(200)],
        "one band": [6_000_000 + rng.randrange(300) for _ in range(401)],
        "one hot value": [5_000_000] * 300 + [4_999_999, 5_000_001, 1, 10**9],
        "long tail": [round(1.3**power) for power in range(80)],
        "single": [7],
        None: [-1, 0, 0, 1],
    }
    return {
        name: [Decimal(amount) / 100 for amount in amounts]
        for name, amounts in cents.items()
    }


def make_amounts_df(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame(
        [*rows, ("no values", None)], "name string, amount decimal(10,2)"
    )


def test_decimal_quantiles_are_exact(any_spark, groups):
    result = quantiles(
        make_amounts_df(any_spark, groups), "amount", PROBABILITIES, by=["name"]
    )
    actual = {
        name: (count, *map(Fraction, stats))
        for name, count, *stats in result.frame.collect()
    }
    assert actual == {
        name: (
            len(values),
            *(exact_quantile(values, p) for p in PROBABILITIES.values()),
        )
        for name, values in groups.items()
    }


def test_grand_total_is_separate_from_null_key_group(any_spark, groups):
    result = quantiles(
        make_amounts_df(any_spark, groups), "amount", MEDIAN, ["name"], with_total=True
    )
    actual = {
        (row.name, row.is_total): Fraction(row.median) for row in result.frame.collect()
    }
    assert actual.pop((None, True)) == exact_quantile(sum(groups.values(), []), 0.5)
    assert actual == {
        (name, False): exact_quantile(values, 0.5) for name, values in groups.items()
    }


def test_median_is_exact_for_tightly_clustered_doubles(any_spark):
    values = [1 + 2.0**-power for power in range(10, 51)]
    df = any_spark.createDataFrame([(value,) for value in values], "x double")
    assert quantiles(df, "x", MEDIAN).frame.first().median == sorted(values)[20]


def test_weights_are_equivalent_to_repeated_rows(spark):
    df = spark.createDataFrame([(1, 3), (1000, 2), (1001, 3)], "x int, copies bigint")
    row = quantiles(df, "x", QUARTILES, weight="copies").frame.first()
    assert tuple(row) == (8, 1, 1000, 1001)


def test_ungrouped_quantiles_return_one_row_for_all_null_input(spark):
    df = spark.createDataFrame([(None,)], "x int")
    assert collect_rows(quantiles(df, "x", MEDIAN).frame) == [(0, None)]


def test_estimated_quantiles_are_within_rank_error(any_spark, groups):
    df = make_amounts_df(any_spark, groups)
    for row in estimated_quantiles(df, "amount", MEDIAN, ["name"]).collect():
        values = [
            *map(float, sum(groups.values(), []) if row.is_total else groups[row.name])
        ]
        assert sum(value < row.median for value in values) <= 0.501 * len(values) + 1
        assert sum(value > row.median for value in values) <= 0.501 * len(values) + 1


def test_merged_sketches_are_accurate_on_large_input(spark):
    row_count = 4_000_000
    df = spark.range(row_count, numPartitions=16).selectExpr(
        "id % 2 AS parity", "id AS x"
    )
    estimates = estimated_quantiles(df, "x", QUARTILES, ["parity"]).collect()
    profile = estimated_profile(df.select("x"), ["x"], QUARTILES).first()
    assert profile.distinct_estimate == pytest.approx(row_count, rel=0.02)
    for row in [*estimates, profile]:
        for name, p in QUARTILES.items():
            assert row[name] == pytest.approx(p * row_count, abs=0.001 * row_count)


def test_ranks_count_strictly_lower_values(any_spark, groups):
    expected = [
        (
            name,
            value.quantize(Decimal("0.01")),
            len(values),
            bisect_left(sorted(values), value),
        )
        for name, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        collect_rows(
            with_ranks(make_amounts_df(any_spark, groups), "amount", ["name"])
        ),
        expected,
    )


def test_trimming_iterates_until_no_outliers_remain(spark, groups):
    def reference_trim(values, passes=0):
        q1 = exact_quantile(values, 0.25)
        q3 = exact_quantile(values, 0.75)
        margin = (q3 - q1) * 3 / 2
        inliers = [
            value for value in values if q1 - margin <= Fraction(value) <= q3 + margin
        ]
        return (
            (passes, inliers)
            if len(inliers) == len(values)
            else reference_trim(inliers, passes + 1)
        )

    result = trim_outliers(make_amounts_df(spark, groups), "amount", ["name"]).collect()
    assert {row.name for row in result} == set(groups)
    assert max(row.passes for row in result) > 5
    for row in result:
        passes, inliers = reference_trim(groups[row.name])
        outlier_count = len(groups[row.name]) - len(inliers)
        assert (row.passes, row.kept, row.removed) == (
            passes,
            len(inliers),
            outlier_count,
        )
        assert (row.low, row.high) == (min(inliers), max(inliers))
        assert Fraction(row.median) == exact_quantile(inliers, 0.5)


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    # In double precision, 0.3 / 0.1 is slightly less than 3.
    tenths_df = spark.range(11).selectExpr("CAST(id / 10 AS decimal(5,1)) AS x")
    bins = histogram(tenths_df, "x", 10, MEDIAN).orderBy("bin_no").collect()
    assert [row.records for row in bins] == [1] * 9 + [2]


def test_histogram_uses_unit_range_for_constant_column(spark):
    bins_df = histogram(spark.range(3).selectExpr("-7 AS x"), "x", 2, MEDIAN)
    assert_same_rows(
        collect_rows(bins_df), [(1, -7.5, -7.0, 0, -7.0), (2, -7.0, -6.5, 3, -7.0)]
    )
