"""Tests for the exact rounding, UTC date/time and geospatial functions."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from kerbside.functions import clock, exact
from kerbside.functions.geo import CITY, distance_km, grid_cell
from kerbside.sources.frames import create_literal_df
from tests.awkward import INF, NAN
from tests.rows import at, collect_tuples


def _round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def _sums_and_means(spark, groups: list[list]) -> list[tuple]:
    group_ids, values = zip(
        *[(group_id, x) for group_id, group in enumerate(groups) for x in group]
    )
    df = create_literal_df(spark, number=group_ids, x=values).repartition(5)
    aggregated_df = df.groupBy("number").agg(
        exact.rounded_sum("x").alias("sum"), exact.rounded_mean("x").alias("mean")
    )
    return collect_tuples(aggregated_df.orderBy("number"), "sum", "mean")


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [10.0, 10.01],
        [4.2, 4.25],
        [-10.0, -10.01],
        [10.004999],
        [0.004999, 0.005],
    ]
    for _ in range(2000):
        decimals, bound = rng.choice([1, 2, 3, 6]), rng.choice([5, 120, 1e8])
        groups.append(
            [
                round(rng.uniform(-bound, bound), decimals)
                for _ in range(rng.choice([1, 2, 4]))
            ]
        )
    totals = [sum(Decimal(repr(x)) for x in group) for group in groups]
    expected = [
        (_round_to_cents(t), _round_to_cents(t / len(group)))
        for t, group in zip(totals, groups)
    ]
    assert _sums_and_means(spark, groups) == expected


def test_extreme_values_pass_through_without_overflow(spark):
    groups = [[None, 2.0], [None], [1e300, 1e300], [INF, 1.0], [9e18, 9e18], [NAN, 1.0]]
    *non_nan_results, nan_result = _sums_and_means(spark, groups)
    assert non_nan_results == [
        (2.0, 2.0),
        (None, None),
        (2e300, 1e300),
        (INF, INF),
        (18e18, 9e18),
    ]
    assert all(map(math.isnan, nan_result))


def test_means_round_correctly_for_large_values(spark):
    offsets_df = spark.range(150_001).selectExpr(
        "10000000000 + id + int(id % 7 = 3) as x"
    )
    assert offsets_df.agg(exact.rounded_mean("x")).first()[0] == 10_000_075_000.14
    assert _sums_and_means(spark, [[2**62 + 1, -(2**62), 0]]) == [(1.0, 0.33)]
    assert _sums_and_means(spark, [[1e300, 1.0, -1e300]]) == [(1.0, 0.33)]


def test_cents_round_half_away_from_zero_without_double_rounding(spark):
    expected = {
        1.005: 101,
        -1.005: -101,
        0.125: 13,
        19.99: 1999,
        0.004: 0,
        10.0049996: 1000,
    }
    expected |= {2e9: 2 * 10**11, 2e15: 2 * 10**17, -1e300: None, None: None}
    amounts_df = create_literal_df(spark, x=list(expected))
    assert dict(collect_tuples(amounts_df.select("x", exact.cents("x")))) == expected
    assert (
        amounts_df.dropna().agg(exact.strict_integer_sum(exact.cents("x"))).first()[0]
        is None
    )


def test_percentages_round_half_up(spark):
    counts_df = create_literal_df(spark, part=[1, 201, 3, 0], whole=[800, 20000, 2, 0])
    percentages = collect_tuples(
        counts_df.select(exact.rounded_percent("part", "whole"))
    )
    assert percentages == [(0.13,), (1.01,), (150.0,), (None,)]


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        at("1969-12-31T23:59:59.999999"),
        at("1970-01-01T00:00"),
        at("2026-01-04T23:30"),
    ]
    date = clock.utc_date("t")
    date_parts_df = create_literal_df(spark, t=timestamps).select(
        date,
        clock.utc_hour("t"),
        clock.week_start(date),
        clock.floor_time("t", clock.HOUR),
    )
    assert collect_tuples(date_parts_df) == [
        (
            t.date(),
            t.hour,
            t.date() - dt.timedelta(t.weekday()),
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in timestamps
    ]


def test_city_bounds_are_inclusive_and_reject_invalid_coordinates(spark):
    lats = [-23.68, -23.46, -23.459999, NAN, -INF, None]
    points_df = create_literal_df(
        spark, origin_lat=lats, origin_lon=[-46.365] * len(lats)
    )
    cells_df = points_df.filter(CITY.holds("origin")).select(*grid_cell("origin", 100))
    assert collect_tuples(cells_df) == [(-2368, -4637), (-2346, -4637)]


def test_one_degree_of_latitude_is_111_km(spark):
    route_df = spark.range(1).withColumns(
        {
            "origin_lat": lit(-23),
            "dest_lat": lit(-24),
            "origin_lon": lit(5),
            "dest_lon": lit(5),
        }
    )
    assert route_df.select(distance_km()).first()[0] == pytest.approx(
        6371 * math.pi / 180
    )
