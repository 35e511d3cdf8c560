"""Tests for date-partitioned tables, keyed tables, scratch storage and interrupted writes."""

import datetime as dt
import random
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from kerbside.plans.layers.silver import get_partition_stats
from kerbside.plans.maintenance.compaction import compact
from kerbside.schemas import EVENT_SCHEMA
from kerbside.session import preferring
from kerbside.sources.dated import DatePartitionedTable, silver_table
from kerbside.sources.files import Location
from kerbside.sources.frames import create_literal_df, stream_files
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import materialize, get_scratch_root
from kerbside.streaming.runner import StreamConfig, append_to
from tests.rows import add_file, list_data_files, make_event, make_df, collect_tuples

YEAR_END_EVENT = make_event("a", "requested", "2025-12-31T23:59:59.999999", fare=1.0)
NEW_YEAR_EVENT = make_event("b", "requested", "2026-01-01T00:00", fare=2.0)
NEXT_DAY_EVENT = make_event("c", "requested", "2026-01-02T12:00", fare=3.0)


def _read_fares(table) -> list[tuple]:
    return sorted(collect_tuples(table.read(), "ride_id", "fare"))


@pytest.fixture
def silver(spark, tmp_path):
    table = silver_table(spark, str(tmp_path / "silver table"))
    table.append(make_df(spark, [YEAR_END_EVENT, NEW_YEAR_EVENT]))
    return table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_insert_missing_is_idempotent(spark, tmp_path, file_format):
    table = silver_table(spark, str(tmp_path), file_format)
    for batch in (
        [YEAR_END_EVENT],
        [],
        [YEAR_END_EVENT, NEW_YEAR_EVENT],
        [NEW_YEAR_EVENT, NEXT_DAY_EVENT],
        [NEXT_DAY_EVENT],
    ):
        table.insert_missing(make_df(spark, batch))
    assert _read_fares(table) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]
    assert sorted(name.rpartition("/")[0] for name in list_data_files(tmp_path)) == [
        "year=2025/month=12/day=31",
        "year=2026/month=1/day=1",
        "year=2026/month=1/day=2",
    ]


@pytest.mark.parametrize(
    "time", ["0001-01-01", "1582-10-09", "9999-12-31T23:59:59.999999"]
)
def test_event_with_extreme_timestamp_is_stored_once(spark, tmp_path, time):
    table = silver_table(spark, str(tmp_path))
    for _attempt in range(2):
        table.insert_missing(make_df(spark, [make_event("a", "requested", time)]))
    assert table.read().count() == 1


def test_outlier_timestamp_does_not_widen_scan(spark, tmp_path):
    table = silver_table(spark, str(tmp_path))
    event_time_col = timestamp_seconds(
        col("id") + NEW_YEAR_EVENT["event_time"].timestamp()
    )
    table.append(
        spark.range(2 * 86_400)
        .select(event_time_col.alias("event_time"))
        .to(EVENT_SCHEMA)
    )
    event_times = [
        "2000-01-01",
        "2026-01-01T03:00",
        "2026-01-01T21:00",
        "2026-01-02T23:59",
    ]
    nearby_df = table._read_around(
        make_df(spark, [make_event("a", "requested", time) for time in event_times])
    )

    assert len(nearby_df.collect()) == 3
    scan = nearby_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 4000


def test_date_range_read_prunes_other_partitions(silver):
    excluded_partition = Path(silver.path, "year=2026/month=1/day=2")
    excluded_partition.mkdir()
    # Deliberately corrupt file: reading it would fail.
    (excluded_partition / "part-0.parquet").write_text("not Parquet")
    in_range_df = silver.read_range(dt.date(2025, 12, 31), dt.date(2026, 1, 1))
    assert sorted(collect_tuples(in_range_df, "year", "month", "day")) == [
        (2025, 12, 31),
        (2026, 1, 1),
    ]
    assert silver.read_dates([dt.date(2026, 1, 1), dt.date(2030, 1, 1)]).count() == 1
    assert silver.read_range(dt.date(2024, 1, 1), dt.date(2024, 2, 1)).isEmpty()


def test_orphan_files_from_failed_append_are_not_committed(spark, silver):
    orphan_dir = Path(
        silver.path, "_temporary/0/task_20260101_0001_m_000000/year=2026/month=1/day=2"
    )
    add_file(orphan_dir, [NEXT_DAY_EVENT], EVENT_SCHEMA)
    silver.insert_missing(make_df(spark, [NEXT_DAY_EVENT]))
    assert _read_fares(silver) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_replace_dates_preserves_other_partitions_and_cleans_up_staging(spark, silver):
    unaffected_files = {
        name for name in list_data_files(silver.path) if "2025" in name.split("/")[0]
    }
    silver.replace_dates(make_df(spark, [NEW_YEAR_EVENT | {"fare": 9.0}]))
    assert _read_fares(silver) == [("a", 1.0), ("b", 9.0)]
    assert unaffected_files < list_data_files(silver.path)
    assert not list(Path(silver.path, "_staged").iterdir())


def test_interrupted_partition_overwrite_is_recovered_exactly_once(
    spark, silver, monkeypatch
):
    def drop_partition_then_crash(*_):
        shutil.rmtree(Path(silver.path, "year=2026/month=1/day=1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DatePartitionedTable, "_write", drop_partition_then_crash)
        silver.replace_dates(make_df(spark, [NEW_YEAR_EVENT | {"fare": 9.0}]))
    silver.recover()
    assert _read_fares(silver) == [("a", 1.0), ("b", 9.0)]

    silver.append(make_df(spark, [NEW_YEAR_EVENT | {"ride_id": "d"}]))
    silver.recover()
    assert _read_fares(silver) == [("a", 1.0), ("b", 9.0), ("d", 2.0)]


def test_file_sink_table_exposes_only_committed_files(spark, tmp_path):
    add_file(
        tmp_path / "in", [YEAR_END_EVENT, YEAR_END_EVENT, NEW_YEAR_EVENT], EVENT_SCHEMA
    )
    table = silver_table(spark, str(tmp_path / "out"))
    source_df = stream_files(spark, str(tmp_path / "in"), EVENT_SCHEMA)
    append_to(source_df, table, StreamConfig(str(tmp_path / "checkpoint"))).wait()
    for name in list_data_files(table.path):
        committed_file = Path(table.path, name)
        shutil.copy(
            committed_file, committed_file.with_name("part-uncommitted.parquet")
        )

    row_counts = dict(
        collect_tuples(get_partition_stats(table), "stored_date", "row_count")
    )
    assert row_counts == {dt.date(2025, 12, 31): 2, dt.date(2026, 1, 1): 1}
    assert table.read_dates([dt.date(2026, 1, 1)]).count() == 1
    with pytest.raises(ValueError, match="commit log"):
        table.append(make_df(spark, [NEXT_DAY_EVENT]))

    report_df = compact(table, into=str(tmp_path / "packed"))
    compaction_stats = sorted(
        collect_tuples(report_df, "rows_before", "rows_after", "files_after")
    )
    assert compaction_stats == [(1, 1, 1), (2, 1, 1)]
    with pytest.raises(FileExistsError):
        compact(table, into=str(tmp_path / "packed"))


def test_keyed_table_behaves_like_a_dictionary(spark, tmp_path):
    rng, expected = random.Random(3), {}
    schema = create_literal_df(spark, key=[0], value=[0]).schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    for version in range(7):
        previous_state, keys = dict(expected), rng.sample(range(12), 6)
        values = [rng.choice([-1, version, version]) for _ in keys]
        if version % 2:
            table.merge(version, create_literal_df(spark, key=[99], value=[99]))
        table.merge(
            version, create_literal_df(spark, key=keys, value=values), col("value") < 0
        )
        expected = {
            k: v for k, v in (expected | dict(zip(keys, values))).items() if v >= 0
        }
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
        assert dict(collect_tuples(table.read(before=version))) == previous_state

    retained_versions = {
        tuple(version_dir.name.lstrip("0").split("-")[::2])
        for version_dir in tmp_path.iterdir()
    }
    assert retained_versions == {
        ("3", "snapshot"),
        ("4", "changes"),
        ("5", "changes"),
        ("6", "snapshot"),
    }
    assert (
        dict(collect_tuples(KeyedTable.open(spark, str(tmp_path), ["key"]).read()))
        == expected
    )
    with pytest.raises(ValueError, match="checkpoint reset"):
        table.merge(0, table.read())


def test_keyed_table_ignores_uncommitted_version(spark, tmp_path):
    df = make_df(spark, [YEAR_END_EVENT])
    table = KeyedTable(spark, str(tmp_path), df.schema, ["ride_id"])
    table.replace(0, df)
    add_file(
        tmp_path / "000000000001-0000-snapshot-cut", [NEXT_DAY_EVENT], EVENT_SCHEMA
    )
    assert (_read_fares(table), table.next_version()) == ([("a", 1.0)], 1)


def test_keyed_table_cleans_up_only_versions_from_current_run(spark, tmp_path):
    df = make_df(spark, [YEAR_END_EVENT])
    KeyedTable(spark, str(tmp_path), df.schema, ["ride_id"]).replace(0, df)
    reopened_table = KeyedTable.open(spark, str(tmp_path), ["ride_id"])
    for version in (1, 2, 3):
        reopened_table.replace(version, df)
    assert sorted(
        int(version_dir.name.partition("-")[0]) for version_dir in tmp_path.iterdir()
    ) == [0, 2, 3]


def test_delta_reads_use_transaction_log_and_tolerate_rewrites(monkeypatch):
    monkeypatch.setattr(Location, "exists", lambda _: True)
    session = Mock()
    table = silver_table(session, "/lake/silver", "delta")
    table.read()
    table.read_stream({"maxBytesPerTrigger": "1g"})
    session.read.load.assert_called_once_with("/lake/silver", format="delta")
    session.readStream.load.assert_called_once_with(
        "/lake/silver", format="delta", ignoreChanges="true", maxBytesPerTrigger="1g"
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_preferred_settings_respect_session_config_and_are_reverted(spark):
    preferred_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with preferring(spark, preferred_settings):
        assert [spark.conf.get(key) for key in preferred_settings] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in preferred_settings] == ["8", None]
