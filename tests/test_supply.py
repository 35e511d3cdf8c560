"""Tests for nearby supply in a dense area, where most drop-offs are aggregated per grid cell."""

import datetime as dt
import random

import pytest

from kerbside.plans.analytics.supply import nearby_supply, build_requests_and_offers
from kerbside.sources.dataset import Dataset
from kerbside.statements import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.rows import at, make_event, write_dataset


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset of rides clustered within about one kilometre and ten minutes.

    A third of the rides share a driver, and some complete before they are requested.
    """
    rng, events = random.Random(11), []
    for ride_index in range(1500):
        driver_id = "fleet" if ride_index % 3 == 0 else f"d{rng.randrange(700)}"
        time_offsets = sorted(rng.sample(range(600), 2), reverse=ride_index % 10 == 0)
        for offset_seconds, status, prefix in zip(
            time_offsets, ("requested", "completed"), ("origin", "dest")
        ):
            lat_offset = rng.random() / 100
            lon_offset = rng.random() / 100
            coordinates = {
                f"{prefix}_lat": -23.6 + lat_offset,
                f"{prefix}_lon": -46.6 + lon_offset,
            }
            event_time = at("2026-01-01") + dt.timedelta(seconds=offset_seconds)
            events.append(
                make_event(
                    f"r{ride_index}",
                    status,
                    event_time,
                    driver_id=driver_id,
                    **coordinates,
                )
            )
    return write_dataset(tmp_path_factory.mktemp("crowded"), ride_events=events)


@pytest.mark.parametrize("fineness", [None, 1, 9])
def test_nearby_supply_matches_brute_force_at_any_grid_resolution(
    spark, crowded_dir, fineness
):
    result_df = nearby_supply(Dataset(spark, crowded_dir).events(), fineness=fineness)
    assert_same_rows(result_df, run_sql(load_statement("nearby_supply"), crowded_dir))


def test_finer_grid_reduces_candidate_pairs(spark, crowded_dir):
    events_df = Dataset(spark, crowded_dir).events()

    def count_pairs(fineness):
        requests_df, offers_df = build_requests_and_offers(
            events_df, 300, 500, fineness
        )
        return requests_df.join(offers_df, ["tile", "slot"]).count()

    coarse_count, auto_count, fine_count = map(count_pairs, (1, None, 9))
    assert coarse_count > auto_count > fine_count and coarse_count > 4 * fine_count
