"""Tests comparing generic operators with brute-force results on random data with many ties."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    lit,
    shiftright,
    struct,
    timestamp_seconds,
    when,
)

from kerbside.operators import ordered
from kerbside.operators.effects import fit_effects
from kerbside.operators.graph import connected_components, pagerank
from kerbside.operators.intervals import hourly_concurrency, overlap_counts
from kerbside.operators.joins import lookup_join, asof_join_other_owner
from kerbside.operators.percentiles import exact_percentiles
from kerbside.operators.proximity import join_nearby
from kerbside.operators.slices import SLICE_ROWS_SETTING, time_slices
from kerbside.session import preferring
from kerbside.sources.frames import create_literal_df
from tests.brute_force import (
    great_circle_metres,
    ridge_effects,
    stationary_distribution,
)
from tests.comparing import assert_same_rows
from tests.rows import get_executed_plan, collect_tuples


def _make_df(spark, rows, *columns):
    return create_literal_df(spark, **dict(zip(columns, zip(*rows)))).repartition(4)


@pytest.mark.parametrize("band_bits", [0, 3, 40])
def test_percentiles_are_exact_for_any_bucket_width(spark, band_bits):
    rng = random.Random(band_bits)
    groups = {
        None: [5],
        "same": [7] * 40,
        "wide": [rng.randint(-(2**50), 2**50) for _ in range(99)],
    }
    groups["ties"] = [rng.randint(-20, 20) for _ in range(300)]
    df = _make_df(
        spark, [(g, x) for g, values in groups.items() for x in values], "g", "x"
    )
    percentiles = {
        f"p{percentile}": percentile for percentile in (0, 1, 7, 50, 99, 100)
    }
    result = exact_percentiles(
        df, ["g"], "x", percentiles, {"total": col("x")}, band_bits
    )
    assert {g: stats for g, *stats in collect_tuples(result)} == {
        g: [len(xs), sum(xs)]
        + [
            min(x for x in xs if 100 * sum(y <= x for y in xs) >= percentile * len(xs))
            for percentile in percentiles.values()
        ]
        for g, xs in groups.items()
    }


@pytest.fixture
def series(spark):
    """Return one long and two short series, each with unique, non-contiguous ordering values."""
    rng = random.Random(5)
    sizes = {"hot": 400, "few": 6, "one": 1}
    rows = [
        (k, t, rng.random())
        for k, n in sizes.items()
        for t in rng.sample(range(-500, 500), n)
    ]
    return _make_df(spark, rows, "key", "t", "x")


def _reference_window():
    return Window.partitionBy("key").orderBy("t")


def test_pair_with_previous_matches_lag_across_slices(series):
    expected = series.withColumn(
        "previous", lag(struct("t", "x")).over(_reference_window())
    ).dropna()
    actual = ordered.pair_with_previous(series, ["key"], "t", shiftright("t", 3))
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_running_totals_and_trailing_mean_span_slices_and_blocks(series):
    measures = {"n": lit(1), "total": col("x")}
    totals_df = ordered.running_totals(
        series, ["key"], ["t"], shiftright("t", 4), measures
    )
    expected = series.withColumns(
        {
            "n": count("*").over(_reference_window()),
            "total": F.sum("x").over(_reference_window()),
            "recent": avg("x").over(_reference_window().rowsBetween(-9, 0)),
        }
    )
    for block_size in (1, 16):
        actual = ordered.trailing_mean(
            totals_df, ["key"], "n", "x", 10, "recent", block_size
        )
        assert_same_rows(actual, expected)


@pytest.fixture(params=[7, 1_000_000])
def slicing(spark, request):
    """Return a session whose slice size is either very small or too large to split any key."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, request.param)
    return session


def test_hot_key_is_split_into_small_time_ordered_slices(spark):
    seconds_expr = "if(id % 3 = 0, 7200 + id / 1e6, id * 100 - 50000)"
    df = spark.range(33_000).selectExpr(
        f"timestamp_seconds({seconds_expr}) as t", "if(id < 30000, 0, id) as key"
    )
    with preferring(spark, {SLICE_ROWS_SETTING: "80"}):
        sliced_df = df.withColumn("slice", time_slices(df, ["key"], "t"))
    slice_ids = [
        slice_id
        for (slice_id,) in collect_tuples(
            sliced_df.filter("key = 0").orderBy("t"), "slice"
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 150
    assert sliced_df.filter("key > 0 and slice is not null").isEmpty()


def test_overlap_counts_and_hourly_concurrency_match_brute_force(slicing):
    rng = random.Random(2)
    starts = [rng.randrange(-40, 40) * 900 + rng.choice([0, 0, 1]) for _ in range(150)]
    intervals = [
        (n, n % 2, s, s + rng.choice([1, 900, 3600, 9900]))
        for n, s in enumerate(starts)
    ]
    timestamp_cols = {name: timestamp_seconds(name) for name in ("start", "end")}
    intervals_df = _make_df(slicing, intervals, "n", "key", "start", "end").withColumns(
        timestamp_cols
    )

    expected_overlaps = defaultdict(int)
    for a, b in itertools.permutations(intervals, 2):
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]:
            expected_overlaps[a[0]] += 1
    overlaps_df = overlap_counts(intervals_df, ["key"], "start", "end")
    assert dict(collect_tuples(overlaps_df, "n", "overlap_count")) == expected_overlaps

    expected_hourly = {}
    for hour in range(-36000, 50400, 3600):
        clipped = [(max(s, hour), min(e, hour + 3600)) for *_, s, e in intervals]
        if clipped := [(s, e) for s, e in clipped if s < e]:
            peak = max(
                sum(s <= instant < e for s, e in clipped) for instant, _ in clipped
            )
            expected_hourly[hour] = [
                len(clipped),
                peak,
                sum(e - s for s, e in clipped) * 1e6,
            ]
    actual_hourly = collect_tuples(hourly_concurrency(intervals_df, "start", "end"))
    assert {
        hour.timestamp(): stats for hour, *stats in actual_hourly
    } == expected_hourly


def test_asof_join_excludes_candidates_with_same_owner(slicing):
    rng = random.Random(4)
    left_rows, right_rows = (
        [
            (rng.choice([*"aab", None]), rng.randrange(-60, 60), rng.choice("xxxxyz"))
            for _ in range(n)
        ]
        for n in (300, 150)
    )
    left_df, right_df = (
        _make_df(slicing, rows, "key", "s", "owner").withColumn(
            "t", timestamp_seconds("s")
        )
        for rows in (left_rows, right_rows)
    )
    joined_df = asof_join_other_owner(
        left_df, right_df, "key", "t", "owner", within=5_000_000
    )
    joined_rows = collect_tuples(joined_df.select("key", "s", "owner", "match"))
    assert len(joined_rows) == len(left_rows)
    for key, epoch_seconds, owner, match in joined_rows:
        eligible = [
            (s, o)
            for k, s, o in right_rows
            if key and k == key and o != owner and 0 < s - epoch_seconds <= 5
        ]
        assert (match and (match["t"].timestamp(), match["owner"])) == min(
            eligible, default=None
        )


@pytest.mark.parametrize("lane", [2, 1000])
def test_join_nearby_returns_each_pair_within_radius_once(spark, lane):
    rng = random.Random(6)
    points = [
        (n, n % 2, -23.68 + rng.random() / 50, -46.82 + rng.random() / 50)
        for n in range(300)
    ]
    left_df, right_df = (
        _make_df(spark, points, p, "key", f"{p}_lat", f"{p}_lon") for p in "ab"
    )
    not_self_match = col("a") != col("b")
    pairs_df = join_nearby(
        left_df, "a", right_df, "b", ["key"], 200, not_self_match, probes_per_lane=lane
    )
    assert sorted(collect_tuples(pairs_df, "a", "b")) == [
        (a[0], b[0])
        for a, b in itertools.permutations(points, 2)
        if a[1] == b[1] and great_circle_metres(a[2:], b[2:]) <= 200
    ]


def test_lookup_join_uses_skew_join_between_aggregations(spark):
    key = when(col("id") < 100_000, 0).otherwise(col("id"))
    df = spark.range(300_000, numPartitions=8).select("id", key.alias("key"))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with preferring(spark, skew_join_conf):
        totals_df = (
            joined_df.groupBy("key")
            .agg(expr("max(id + count) as most"))
            .agg(F.sum("most"))
        )
        assert "skew=true" in get_executed_plan(totals_df)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    nodes = [f"n{i}" for i in random.Random(8).sample(range(1000), 300)]
    chain = nodes[:150]
    star = nodes[150:297]
    pair = nodes[297:299]
    singleton = nodes[299:]
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, star[0]) for leaf in star[1:]],
        pair,
        singleton * 2,
    ]
    labels = collect_tuples(connected_components(_make_df(spark, edges, "src", "dst")))
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, (chain, star, pair, singleton))
    )
    assert all(component == min(nodes) for component, nodes in members.items())


@pytest.mark.parametrize("damping", [0.3, 0.85])
def test_pagerank_matches_stationary_distribution(spark, damping):
    rng = random.Random(9)
    weights = {
        (rng.randrange(8), rng.randrange(14)): rng.randint(1, 9) for _ in range(40)
    }
    edges_df = _make_df(
        spark, [(*edge, w) for edge, w in weights.items()], "src", "dst", "weight"
    )
    ranks_df = pagerank(edges_df, damping, tolerance=1e-10)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        stationary_distribution(weights, damping), abs=1e-9
    )


@pytest.mark.parametrize("broadcast_levels", [0, 10_000])
def test_effects_match_closed_form_ridge_solution(spark, broadcast_levels):
    rng = random.Random(10)
    rows = [
        (rng.choice("aaaabcdef"), rng.choice("aaabcdefghij"), rng.uniform(1, 5))
        for _ in range(200)
    ]
    rows.append(("island", "island", 5.0))
    df = _make_df(spark, rows, "x", "y", "value")
    model = fit_effects(df, "x", "y", "value", 5, broadcast_levels=broadcast_levels)
    mean, x_effects, y_effects = ridge_effects(rows, 5)
    assert math.isclose(model.mean, mean)
    assert dict(collect_tuples(model.first, "x", "effect")) == pytest.approx(
        x_effects, abs=1e-8
    )
    assert dict(collect_tuples(model.second, "y", "effect")) == pytest.approx(
        y_effects, abs=1e-8
    )


@pytest.mark.parametrize("values", [[4.0], [4.1, 4.1, 4.1], [1.0, 5.0]])
def test_effects_of_degenerate_input_are_finite(spark, values):
    rows = [("a", f"p{i}", value) for i, value in enumerate(values)]
    model = fit_effects(_make_df(spark, rows, "x", "y", "value"), "x", "y", "value", 5)
    assert np.allclose(collect_tuples(model.first, "effect"), 0)
