"""Tests for drift alert thresholds and the data dictionary and column overlap commands."""

from kerbside.cli import EXIT_CHECK_FAILED, main
from kerbside.lakehouse import Lakehouse
from kerbside.schemas import BRONZE_SCHEMA
from tests.rows import make_event, make_df, make_message, collect_tuples


def _make_fare_events(shift, count=1000):
    return [
        make_event(f"r{n}", "requested", "2026-01-01T10:00", fare=n + shift)
        for n in range(count)
    ]


def _run_cli(spark, base_dir, command):
    return main([arg.replace("@", str(base_dir)) for arg in command.split()], spark)


def test_drift_alert_requires_distance_above_threshold_and_min_sample_size(
    spark, tmp_path
):
    events_by_day = {
        1: _make_fare_events(100.0),
        2: _make_fare_events(101.0),
        3: _make_fare_events(-101.0),
        4: _make_fare_events(5000.0, 999),
    }
    messages = [
        make_message(offset, f"2026-02-0{day}T00:00", event, partition=day)
        for day, events in events_by_day.items()
        for offset, event in enumerate(events)
    ]
    lakehouse = Lakehouse(spark, str(tmp_path))
    lakehouse.bronze.append(make_df(spark, messages, BRONZE_SCHEMA))
    lakehouse.silver.append(
        make_df(spark, _make_fare_events(0.0) + _make_fare_events(0.0, 500))
    )

    command = "drift --bronze @/bronze --silver @/silver --dates 2026-02-01 2026-02-04 --output @/out"
    assert _run_cli(spark, tmp_path, command) == EXIT_CHECK_FAILED
    drift_df = spark.read.parquet(f"{tmp_path}/out").orderBy("landed_date")
    fare_drift = collect_tuples(
        drift_df.filter("column_name = 'fare'"), "distance", "alert"
    )
    assert fare_drift == [(0.1, False), (0.101, True), (0.101, True), (1.0, False)]
    assert (
        collect_tuples(drift_df.filter("column_name <> 'fare'"), "distance", "alert")
        == [(None, False)] * 20
    )


def test_dictionary_and_overlap_commands_describe_stored_tables(spark, tmp_path):
    events = [
        make_event("a", "cancelled", f"2026-01-01T10:0{minute}") for minute in (1, 2)
    ]
    events.append(
        make_event("b", "completed", "2026-01-01T10:00", driver_id="d", fare=9.0)
    )
    Lakehouse(spark, str(tmp_path)).silver.append(make_df(spark, events))
    for command in [
        "gold --silver @/silver --gold @/gold",
        "catalog --silver @/silver --gold @/gold --catalog @/catalog",
        "dictionary --gold @/gold --catalog @/catalog --output @/dictionary",
        "overlap --silver @/silver --gold @/gold --output @/overlap",
    ]:
        assert _run_cli(spark, tmp_path, command) == 0, command

    entries = {
        row[:2]: row[2:]
        for row in collect_tuples(spark.read.parquet(f"{tmp_path}/dictionary"))
    }
    assert len(entries) == 57 and all(
        table_desc and column_desc for table_desc, column_desc, *_ in entries.values()
    )
    assert entries["ride_events", "year"][2:] == (None, None, None)
    assert entries["cancelled_rides", "ride_id"][2:] == (
        "ride_events",
        "not_null,unique",
        False,
    )
    assert entries["driver_ratings", "avg_rating"][2:] == (
        "completed_rides",
        "not_null",
        True,
    )

    overlaps = {
        row[:4]: row[4:]
        for row in collect_tuples(spark.read.parquet(f"{tmp_path}/overlap"))
    }
    assert overlaps["ride_events", "ride_id", "completed_rides", "ride_id"] == (
        2,
        1,
        2,
        "covers",
    )
    assert overlaps["completed_rides", "ride_id", "ride_events", "ride_id"] == (
        1,
        1,
        0,
        "within",
    )
