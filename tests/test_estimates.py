"""Tests for sketch and sample error bounds, and for iterative results against exact solutions."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from kerbside.plans.analytics import queries as analytics
from kerbside.plans.analytics.activity import sample_rides
from kerbside.plans.models import queries as models
from kerbside.plans.quality import queries as quality
from kerbside.sources.dataset import Dataset
from kerbside.statements import expand_statements
from tests.brute_force import ridge_effects, stationary_distribution
from tests.comparing import assert_same_rows, run_sql
from tests.rows import collect_tuples

ID_COLUMNS = ["ride_id", "driver_id", "passenger_id"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_statements(sql), data_dir).to_pylist()
    ]


def test_active_counts_are_within_five_percent(spark, data_dir):
    events = _query_rows(
        f"SELECT event_date, {', '.join(ID_COLUMNS)} FROM ($described_events)", data_dir
    )
    events_by_period = {("all", min(row[0] for row in events)): events}
    for row in events:
        week_start = row[0] - dt.timedelta(row[0].weekday())
        events_by_period.setdefault(("day", row[0]), []).append(row)
        events_by_period.setdefault(("week", week_start), []).append(row)

    result = collect_tuples(analytics.approx_active_counts(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(events_by_period)
    for grain, start, event_count, *estimates in result:
        assert event_count == len(events_by_period[grain, start])
        for column_index, estimate in enumerate(estimates, start=1):
            exact_count = len(
                {row[column_index] for row in events_by_period[grain, start]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    events = run_sql("SELECT * FROM ride_events", data_dir)
    result = collect_tuples(quality.approx_column_quantiles(spark, data_dir))
    assert len(result) == 42
    for column, percentile, count, estimate in result:
        values = events[column].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - percentile * count / 100).min() <= 0.002 * count + 1


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    events = run_sql("SELECT * FROM ride_events", data_dir)
    exact_counts = Counter(
        (column, value)
        for column in ID_COLUMNS
        for value in events[column].drop_null().to_pylist()
    )
    result = collect_tuples(quality.approx_heavy_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        k for k, n in exact_counts.items() if 1000 * n >= len(events)
    }
    for column, value, estimate, table_rows in result:
        assert table_rows == len(events)
        assert (
            exact_counts[column, value]
            >= 0.0005 * table_rows
            >= abs(estimate - exact_counts[column, value])
        )


def test_sample_keeps_all_events_for_ten_percent_of_rides(spark, data_dir):
    events_df = Dataset(spark, data_dir).events()
    sample_df = analytics.ride_sample(spark, data_dir)
    sampled_ids_df, all_ids_df = (
        df.select("ride_id").distinct() for df in (sample_df, events_df)
    )
    assert abs(sampled_ids_df.count() - all_ids_df.count() / 10) <= 2 + 1.5 * math.sqrt(
        all_ids_df.count()
    )
    assert_same_rows(sample_df, events_df.join(sampled_ids_df, "ride_id", "left_semi"))
    completed_filter = "status = 'completed'"
    assert_same_rows(
        sample_rides(events_df.filter(completed_filter).repartition(3)),
        sample_df.filter(completed_filter),
    )


def test_cell_scores_match_stationary_distribution(spark, data_dir):
    sql = """SELECT floor(origin_lat * 100) a, floor(origin_lon * 100) b,
                    floor(dest_lat * 100) c, floor(dest_lon * 100) d
             FROM ($distinct_events) WHERE status = 'completed' AND from_city AND to_city"""
    trips = [(row[:2], row[2:]) for row in _query_rows(sql, data_dir)]
    departures, arrivals = map(Counter, zip(*trips))
    expected_scores = stationary_distribution(Counter(trips), 0.85)
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(analytics.cell_flow_rank(spark, data_dir))
    }
    assert result == {
        cell: (departures[cell], arrivals[cell], pytest.approx(score, rel=1e-9))
        for cell, score in expected_scores.items()
    }


def test_adjusted_ratings_match_ridge_regression(spark, data_dir):
    sql = """SELECT driver_id, passenger_id, rating FROM ($distinct_events)
             WHERE status = 'completed' AND rating BETWEEN 1 AND 5
               AND driver_id IS NOT NULL AND passenger_id IS NOT NULL"""
    ratings = _query_rows(sql, data_dir)
    mean, effects, _ = ridge_effects(ratings, 5)
    result = collect_tuples(models.adjusted_driver_ratings(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(effects)
    for driver_id, *metrics in result:
        driver_ratings = [
            rating
            for rated_driver_id, _, rating in ratings
            if rated_driver_id == driver_id
        ]
        assert metrics == pytest.approx(
            [len(driver_ratings), np.mean(driver_ratings), mean + effects[driver_id]],
            abs=1e-8,
        )
