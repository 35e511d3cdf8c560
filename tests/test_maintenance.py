"""Tests that maintenance jobs are idempotent and rewrite only the affected data."""

import datetime as dt
from unittest.mock import Mock

import pytest

from kerbside.plans.gold import incremental, tables
from kerbside.plans.layers.silver import quarantine, replay
from kerbside.plans.maintenance import changes, repairs
from kerbside.plans.maintenance.compaction import compact
from kerbside.schemas import BRONZE_SCHEMA, DATE_PARTS, MESSAGE_SCHEMA, OUTBOX_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.dated import (
    DatePartitionedTable,
    bronze_table,
    quarantine_table,
    silver_table,
)
from tests.awkward import NAN
from tests.comparing import assert_same_rows
from tests.rows import (
    list_data_files,
    make_event,
    make_df,
    make_message,
    collect_tuples,
)

FIRST = make_event("a", "completed", "2026-01-01T10:00", driver_id="d1", fare=NAN)
SECOND_EVENT = make_event(
    "b", "completed", "2026-01-02T10:00", driver_id="d2", fare=20.0
)
THIRD_EVENT = make_event(
    "c", "completed", "2026-01-03T10:00", driver_id="d3", fare=30.0
)
NEW_EVENT = make_event("d", "completed", "2026-01-03T11:00", driver_id="d4", fare=40.0)


@pytest.fixture
def silver(spark, tmp_path):
    table = silver_table(spark, str(tmp_path / "silver"))
    repairs.load_history(
        table, make_df(spark, [FIRST, FIRST, SECOND_EVENT, THIRD_EVENT])
    )
    return table


def _make_outbox_df(spark, events):
    return make_df(
        spark, [row | {"outbox_id": n} for n, row in enumerate(events)], OUTBOX_SCHEMA
    )


def _make_bronze_df(spark, events):
    return make_df(
        spark,
        [make_message(n, "2026-01-05", row) for n, row in enumerate(events)],
        BRONZE_SCHEMA,
    )


def _rewritten_days(table, files_before) -> set[str]:
    return {name.split("/")[2] for name in files_before - list_data_files(table.path)}


def _assert_idempotent(table, job) -> None:
    files_before = list_data_files(table.path)
    job()
    assert list_data_files(table.path) == files_before


def test_merge_bronze_is_insert_only(spark, silver):
    files_before = list_data_files(silver.path)
    bronze_df = _make_bronze_df(
        spark, [SECOND_EVENT | {"fare": 1.0}, NEW_EVENT, NEW_EVENT | {"fare": 2.0}]
    )
    repairs.merge_bronze(silver, bronze_df)
    assert sorted(collect_tuples(silver.read().filter("ride_id > 'a'"), "fare")) == [
        (20,),
        (30,),
        (40,),
    ]
    assert not _rewritten_days(silver, files_before)
    _assert_idempotent(silver, lambda: repairs.merge_bronze(silver, bronze_df))


def test_upsert_rewrites_only_partitions_with_updates(spark, silver):
    files_before = list_data_files(silver.path)
    outbox_df = _make_outbox_df(
        spark,
        [FIRST, SECOND_EVENT | {"fare": 1.0}, SECOND_EVENT | {"fare": None}, NEW_EVENT],
    )
    changes_df = repairs.upsert_outbox(silver, outbox_df)
    assert dict(collect_tuples(changes_df, "ride_id", "change_kind")) == {
        "b": "updated",
        "d": "inserted",
    }
    assert _rewritten_days(silver, files_before) == {"day=2"}
    _assert_idempotent(silver, lambda: repairs.upsert_outbox(silver, outbox_df))


@pytest.mark.parametrize("step", ["_apply_staged", "append"])
def test_interrupted_upsert_completes_on_retry(spark, silver, monkeypatch, step):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    corrected = SECOND_EVENT | {"fare": 1.0}
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DatePartitionedTable, step, raise_interrupt)
        repairs.upsert_outbox(silver, _make_outbox_df(spark, [corrected, NEW_EVENT]))
    repairs.upsert_outbox(silver, _make_outbox_df(spark, [corrected, NEW_EVENT]))
    assert_same_rows(
        silver.read().drop(*DATE_PARTS),
        make_df(spark, [FIRST, corrected, THIRD_EVENT, NEW_EVENT]),
    )


def test_backfill_updates_only_destination_columns(spark, silver):
    files_before = list_data_files(silver.path)
    destination = {"dest_lat": -23.5, "dest_lon": -46.6}
    source_events = [
        THIRD_EVENT | {"dest_lat": 1.0},
        SECOND_EVENT | destination | {"fare": 1.0},
        NEW_EVENT | destination,
    ]
    repairs.backfill_destinations(silver, _make_bronze_df(spark, source_events))
    expected = make_df(spark, [FIRST, SECOND_EVENT | destination, THIRD_EVENT])
    assert_same_rows(silver.read().drop(*DATE_PARTS), expected)
    assert _rewritten_days(silver, files_before) == {"day=2"}
    _assert_idempotent(
        silver,
        lambda: repairs.backfill_destinations(
            silver, _make_bronze_df(spark, source_events)
        ),
    )


def test_catch_up_ingests_missing_earlier_and_later_offsets(spark, tmp_path):
    messages = [make_message(offset, "2026-01-01", "same text") for offset in range(6)]
    bronze = bronze_table(spark, str(tmp_path))
    bronze.append(
        make_df(
            spark,
            [messages[1], messages[1], make_message(3, "2025-06-01", "other")],
            BRONZE_SCHEMA,
        )
    )
    repairs.catch_up(bronze, make_df(spark, messages, MESSAGE_SCHEMA))
    offsets = [offset for (offset,) in collect_tuples(bronze.read(), "msg_offset")]
    assert sorted(offsets) == [0, 1, 1, 2, 3, 4, 5]
    _assert_idempotent(
        bronze,
        lambda: repairs.catch_up(bronze, make_df(spark, messages, MESSAGE_SCHEMA)),
    )


def test_quarantine_is_idempotent(spark, awkward_dir, tmp_path):
    payloads_df = Dataset(spark, awkward_dir).payloads()
    table = quarantine_table(spark, str(tmp_path))
    quarantine(payloads_df, table)
    _assert_idempotent(table, lambda: quarantine(payloads_df, table))


def test_replay_rejects_non_empty_target(spark, silver):
    with pytest.raises(FileExistsError):
        replay(_make_bronze_df(spark, [NEW_EVENT]), silver)
    assert silver.read().count() == 3


def test_compaction_resizes_files_deduplicates_and_skips_compacted_partitions(
    spark, silver
):
    requests = [
        make_event(f"r{i}", "requested", "2026-01-02T10:00") for i in range(250)
    ]
    for start in range(0, 250, 50):
        silver.append(make_df(spark, requests[start : start + 60]))
    silver.append(make_df(spark, [FIRST]))
    files_before = list_data_files(silver.path)

    report = {
        date.day: stats
        for date, *stats in collect_tuples(compact(silver, rows_per_file=100))
    }
    assert report == {1: [2, 1, 2, 1], 2: [291, 251, 6, 3], 3: [1, 1, 1, 1]}
    assert_same_rows(
        silver.read().drop(*DATE_PARTS),
        make_df(spark, [FIRST, SECOND_EVENT, THIRD_EVENT, *requests]),
    )
    assert _rewritten_days(silver, files_before) == {"day=1", "day=2"}
    _assert_idempotent(silver, lambda: compact(silver, rows_per_file=100))


def test_summary_updates_write_only_affected_rows(spark, silver, tmp_path):
    root = str(tmp_path)
    silver.append(make_df(spark, [make_event("e", "requested", "2026-01-04T10:00")]))
    cancelled = SECOND_EVENT | {"status": "cancelled"}
    reassigned = FIRST | {"driver_id": "d9", "fare": 5.0}
    changes_df = changes.changed_events(
        silver.read(), _make_outbox_df(spark, [cancelled, reassigned, NEW_EVENT])
    )
    for _attempt in range(2):
        incremental.update_summaries(root, silver.read(), changes_df)
    repairs.apply_changes(silver, changes_df)

    events_df = silver.read()
    drivers = incremental.DriverSummaryTable(spark, root)
    rates = incremental.DailyCancellationRateTable(spark, root)
    assert_same_rows(
        drivers.table.read(), tables.driver_summary(tables.completed_rides(events_df))
    )
    assert_same_rows(rates.table.read(), tables.daily_cancellation_rate(events_df))

    def read_version_rows(summary, version, *columns):
        return collect_tuples(
            spark.read.parquet(f"{summary.table.path}/{version:012d}-*"), *columns
        )

    deleted_flags = dict(read_version_rows(drivers, 1, "driver_id", "_deleted"))
    assert deleted_flags == {"d1": True, "d2": True, "d4": False, "d9": False}
    assert read_version_rows(drivers, 2) == []
    assert sorted(read_version_rows(rates, 1, "day")) == [(1,), (2,), (3,)]


def test_driver_summary_update_requires_only_changed_partitions(
    spark, silver, tmp_path
):
    dimension = incremental.DriverSummaryTable(spark, str(tmp_path))
    dimension.rebuild(silver.read())
    changes_df = changes.changed_events(
        silver.read(), _make_outbox_df(spark, [NEW_EVENT | {"driver_id": "d2"}])
    )
    dimension.update(silver.read_dates([dt.date(2026, 1, 3)]), changes_df)
    assert ("d2", 2, 60.0, 30.0, None) in collect_tuples(dimension.table.read())


def test_driver_summary_ignores_subtotals_from_interrupted_update(
    spark, silver, tmp_path, monkeypatch
):
    dimension = incremental.DriverSummaryTable(spark, str(tmp_path))
    dimension.rebuild(silver.read())

    def update_summary(event):
        history_df = silver.read()
        dimension.update(
            history_df,
            changes.changed_events(history_df, _make_outbox_df(spark, [event])),
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(dimension.table, "merge", Mock(side_effect=KeyboardInterrupt))
        update_summary(NEW_EVENT | {"driver_id": "d2"})
    update_summary(SECOND_EVENT | {"fare": 25.0})
    assert ("d2", 1, 25.0, 25.0, None) in collect_tuples(dimension.table.read())
