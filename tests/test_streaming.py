"""Test that streaming results match batch results regardless of batching, order and restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside import registry
from kerbside.functions.clock import DAY
from kerbside.lakehouse import Lakehouse
from kerbside.plans.gold.tables import completed_rides, driver_summary
from kerbside.plans.maintenance.compaction import compact
from kerbside.plans.maintenance.repairs import upsert_outbox
from kerbside.schemas import (
    BRONZE_SCHEMA,
    DATE_PARTS,
    EVENT_FIELDS,
    EVENT_KEY,
    EVENT_SCHEMA,
)
from kerbside.sources.dataset import TABLE_SCHEMAS, Dataset
from kerbside.sources.dated import DatePartitionedTable, silver_table
from kerbside.sources.frames import stream_files
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.replay import deliveries
from kerbside.sources.topic import FolderTopic
from kerbside.statements import expand_statements, load_statement
from kerbside.streaming import queries
from kerbside.streaming.ingest import start_event_feed
from kerbside.streaming.rides import start_driver_totals
from kerbside.streaming.runner import StreamConfig
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    add_file,
    at,
    list_data_files,
    make_event,
    make_df,
    make_message,
    collect_tuples,
    write_dataset,
)

MESSAGE_SCHEMA = TABLE_SCHEMAS["ride_messages"]
VIEWS = registry.TOPIC_VIEWS | registry.EVENT_VIEWS


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with few state partitions, as each is opened and committed per batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


class StreamHarness:
    """Feeds micro-batches to a streaming query, restarting it from its checkpoint each time."""

    def __init__(self, spark, base_dir: Path, start, schema=EVENT_SCHEMA):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.schema = schema

    def deliver(self, *batches):
        for rows in batches:
            add_file(self.folder / "in", rows, self.schema)
        read_options = {"maxFilesPerTrigger": "1"}
        source_df = stream_files(
            self.spark, str(self.folder / "in"), self.schema, options=read_options
        )
        return self.start(
            source_df,
            str(self.folder / "out"),
            StreamConfig(str(self.folder / "saved")),
        ).wait()


def _crash_after(patch, target_class, method_name: str) -> None:
    """Patch a write method to succeed and then raise before Spark can commit the micro-batch."""
    original_write = getattr(target_class, method_name)

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise ConnectionError("made-up crash")

    patch.setattr(target_class, method_name, write_then_crash)


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_streaming_view_handles_out_of_order_data_restarts_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_name = "ride_messages" if name in registry.TOPIC_VIEWS else "ride_events"
    rows = generate_edge_case_tables()[source_name]
    random.Random(name).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, VIEWS[name], TABLE_SCHEMAS[source_name])

    harness.deliver(rows[0::4])
    if name == "request_match":
        harness.deliver(rows[1::4])
    else:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            _crash_after(patch, KeyedTable, "merge")
            harness.deliver(rows[1::4])
    result_df = harness.deliver(rows[2::4], rows[3::4]).drop(*DATE_PARTS)

    assert_same_rows(result_df, run_sql(load_statement(f"stream_{name}"), awkward_dir))


def test_driver_totals_stay_correct_after_crash_compaction_and_upserts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    silver = silver_table(spark, str(tmp_path / "silver"))
    events = generate_edge_case_tables()["ride_events"]

    def run_driver_totals():
        return start_driver_totals(
            silver, str(tmp_path / "out"), StreamConfig(str(tmp_path / "c"))
        ).wait()

    silver.append(make_df(spark, events[0::2]))
    run_driver_totals()
    silver.append(make_df(spark, events[1::2]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        _crash_after(patch, KeyedTable, "merge")
        run_driver_totals()
    assert_same_rows(
        run_driver_totals(), run_sql(load_statement("driver_summary"), awkward_dir)
    )

    compact(silver)
    upsert_outbox(silver, Dataset(spark, awkward_dir).outbox())
    assert_same_rows(
        run_driver_totals(), driver_summary(completed_rides(silver.read()))
    )


@pytest.mark.parametrize("name", ["stalled_rides", "passenger_sessions"])
def test_stateful_batch_can_be_recomputed(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    """Disable caching to simulate losing every executor between the steps of a micro-batch."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    events = generate_edge_case_tables()["ride_events"]
    result_df = StreamHarness(spark, tmp_path, VIEWS[name]).deliver(
        events[0::2], events[1::2]
    )
    assert_same_rows(result_df, run_sql(load_statement(f"stream_{name}"), awkward_dir))


def test_stall_alerts_update_with_event_time_and_late_events(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, VIEWS["stalled_rides"])

    def get_alerts_after(*events):
        return sorted(collect_tuples(harness.deliver(events), "ride_id", "last_status"))

    pending_requests = [
        make_event(ride_id, "requested", "2026-01-01T08:00") for ride_id in "abc"
    ]
    assert (
        get_alerts_after(
            *pending_requests, make_event("x", "completed", "2026-01-01T10:00")
        )
        == []
    )
    assert (
        len(get_alerts_after(make_event("y", "completed", "2026-01-01T10:00:01"))) == 3
    )
    assert get_alerts_after(
        make_event("a", "cancelled", "2026-01-01T07:00"),
        make_event("b", "accepted", "2026-01-01T08:00:00.5"),
        make_event("c", "accepted", "2026-01-01T09:00"),
        make_event("old", "arrived", "2000-01-01"),
    ) == [("b", "accepted"), ("old", "arrived")]
    assert ("c", "accepted") in get_alerts_after(
        make_event("z", "completed", "2026-01-02")
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, VIEWS["passenger_sessions"])

    def get_sessions_after(*event_times):
        events = [
            make_event("r", "requested", f"2026-01-01T{t}", passenger_id="p")
            for t in event_times
        ]
        sessions = collect_tuples(
            harness.deliver(events), "session_start", "session_end", "event_count"
        )
        return sorted((start.hour, end.hour, count) for start, end, count in sessions)

    assert get_sessions_after("08:00", "10:00", "20:00") == [
        (8, 8, 1),
        (10, 10, 1),
        (20, 20, 1),
    ]
    assert get_sessions_after("09:00", "10:00") == [(8, 10, 3), (20, 20, 1)]
    assert get_sessions_after("07:00") == [(7, 10, 4), (20, 20, 1)]


@pytest.mark.parametrize("lateness, kept", [(None, "abcde"), ("24 hours", "abce")])
def test_late_events_are_dropped_only_with_watermark(spark, tmp_path, lateness, kept):
    def start_feed(source_df, path, config):
        return start_event_feed(source_df, silver_table(spark, path), config, lateness)

    def make_batch(**event_times):
        return [
            make_message(0, "2026-02-01", make_event(ride_id, "requested", t))
            for ride_id, t in event_times.items()
        ]

    harness = StreamHarness(spark, tmp_path, start_feed, BRONZE_SCHEMA)
    harness.deliver(make_batch(a="2026-01-01", b="2026-01-10") * 2)
    harness.deliver(make_batch(c="2026-01-10"))
    late_batch = make_batch(
        a="2026-01-01", b="2026-01-10", d="2026-01-02", e="2026-01-09T00:00:00.000001"
    )
    assert (
        "".join(
            sorted(
                ride_id
                for (ride_id,) in collect_tuples(harness.deliver(late_batch), "ride_id")
            )
        )
        == kept
    )


@pytest.mark.parametrize(
    "query, parsed, lateness",
    [
        (queries.stream_dedup, "$parsed_payloads", "20000 years"),
        (queries.stream_bounded_dedup, "$parsed_messages", "24 hours"),
    ],
)
def test_dedup_keeps_one_intact_record_per_on_time_event(
    spark, awkward_dir, query, parsed, lateness
):
    sql = f"""SELECT {", ".join(EVENT_FIELDS)}, event_time + INTERVAL '{lateness}'
                     > max(event_time) OVER (ORDER BY msg_time) AS on_time
              FROM ({parsed}) WHERE is_valid"""
    input_df = spark.createDataFrame(run_sql(expand_statements(sql), awkward_dir))
    result_df = query(spark, awkward_dir).select(*EVENT_FIELDS)
    keys = collect_tuples(result_df, *EVENT_KEY)
    assert len(keys) == len(set(keys))
    assert set(keys) >= set(collect_tuples(input_df.filter("on_time"), *EVENT_KEY))
    assert result_df.exceptAll(input_df.drop("on_time")).isEmpty()


def test_state_is_evicted_during_day_by_day_replay(spark, tmp_path):
    days = [f"2026-01-0{day}" for day in (9, 1, 7, 3, 5)]
    rows = [
        make_message(n, day, make_event(f"r{n}", "requested", day))
        for day in days
        for n in range(10)
    ]
    table = silver_table(spark, str(tmp_path / "out"))
    config = StreamConfig(str(tmp_path / "saved"))
    evicted_counts = []
    for stream_df in deliveries(
        make_df(spark, rows * 2, BRONZE_SCHEMA), "msg_time", DAY
    ):
        feed = start_event_feed(stream_df, table, config, "24 hours")
        feed.wait()
        evicted_counts.append(
            sum(p.stateOperators[0].numRowsRemoved for p in feed.query.recentProgress)
        )
    assert evicted_counts == [0, 10, 10, 10, 10] and table.read().count() == 50


def test_replay_files_are_splittable_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "kerbside.sources.replay.scratch_folder", lambda *_: str(tmp_path)
    )
    df = spark.range(400_000).selectExpr(
        "timestamp_micros(id) time", "sha2(string(id), 256) x"
    )
    next(deliveries(df, "time", DAY))
    footers = [pq.read_metadata(path) for path in tmp_path.glob("released/*/*.parquet")]
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 400_000 and max(row_group_sizes) < 40_000


def test_bounded_dedup_restarts_from_one_state_snapshot_per_core(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_cores + 1)
    workspace = str(tmp_path / "out"), StreamConfig(str(tmp_path / "saved"))
    monkeypatch.setattr(queries, "_workspace", lambda _: workspace)
    messages = [
        make_message(n, f"2026-01-0{n}", make_event("a", "requested", "2026-01-01"))
        for n in (1, 2)
    ]
    dataset_dir = write_dataset(tmp_path / "in", ride_messages=messages)

    assert collect_tuples(
        queries.stream_bounded_dedup(session, dataset_dir), "ride_id"
    ) == [("a",)]
    assert not list(tmp_path.glob("saved/state/0/*/*.changelog"))
    assert len(list(tmp_path.glob("saved/state/0/*/1.zip"))) == num_cores
    assert session.conf.get("spark.sql.shuffle.partitions") == str(num_cores + 1)


@pytest.mark.parametrize("order", [(2, 1, 0), (2, 0, 1)])
def test_dedup_keeps_earliest_message_regardless_of_batch_order(spark, tmp_path, order):
    lakehouse = Lakehouse(spark, str(tmp_path))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for index in order:
        duplicate_event = make_event(
            "a", ["cancelled", "completed", "cancelled"][index], "2026-01-01"
        )
        unrelated_event = make_event(f"b{index}", "requested", "2026-01-01")
        day = f"2026-01-0{index + 2}"
        messages = [
            make_message(0, day, duplicate_event, index),
            make_message(1, day, unrelated_event, index),
        ]
        add_file(tmp_path / "topic", messages, MESSAGE_SCHEMA)
        lakehouse.ingest(topic.read_stream())
    statuses = [
        row.status for row in lakehouse.silver.read().orderBy("ride_id").collect()
    ]
    assert statuses == ["cancelled", "requested", "requested", "requested"]


def test_ingestion_is_idempotent_across_crash_restarts_and_checkpoint_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    messages = sorted(
        generate_edge_case_tables()["ride_messages"], key=lambda row: row["msg_time"]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    lakehouse = Lakehouse(spark, str(tmp_path))
    noon = at("2026-01-01T12:00")

    add_file(
        tmp_path / "topic",
        [m for m in messages if m["msg_time"] < noon],
        MESSAGE_SCHEMA,
    )
    lakehouse.ingest(topic.read_stream())
    add_file(
        tmp_path / "topic",
        [m for m in messages if m["msg_time"] >= noon],
        MESSAGE_SCHEMA,
    )
    with monkeypatch.context() as patch:
        _crash_after(patch, DatePartitionedTable, "insert_missing")
        for start_stream in (
            lambda: lakehouse.start_bronze(topic.read_stream()),
            lakehouse.start_silver,
        ):
            with pytest.raises(StreamingQueryException):
                start_stream().wait()
    lakehouse.ingest(topic.read_stream())

    files_before = [
        list_data_files(table.path) for table in (lakehouse.bronze, lakehouse.silver)
    ]
    idle_stream = lakehouse.start_bronze(topic.read_stream())
    idle_stream.wait()
    assert (
        sum(progress.numInputRows for progress in idle_stream.query.recentProgress) == 0
    )
    (tmp_path / "checkpoints").rename(tmp_path / "mislaid")
    lakehouse.ingest(topic.read_stream())

    assert files_before == [
        list_data_files(table.path) for table in (lakehouse.bronze, lakehouse.silver)
    ]
    assert_same_rows(
        lakehouse.bronze.read(), run_sql(load_statement("bronze_envelope"), awkward_dir)
    )
    assert_same_rows(
        lakehouse.silver.read(), run_sql(load_statement("topic_to_silver"), awkward_dir)
    )


def test_bronze_and_silver_streams_run_concurrently_from_cold_start(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    lakehouse = Lakehouse(spark, str(tmp_path))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    silver_stream = lakehouse.start_silver("100 milliseconds")
    bronze_stream = lakehouse.start_bronze(topic.read_stream(), "100 milliseconds")
    try:
        for offset, ride_id in enumerate("aba"):
            message = make_message(
                offset, "2026-01-09", make_event(ride_id, "requested", "2026-01-01")
            )
            add_file(tmp_path / "topic", [message], MESSAGE_SCHEMA)
            for stream in (bronze_stream, silver_stream):
                time.sleep(0.2)
                stream.query.processAllAvailable()
    finally:
        bronze_stream.query.stop()
        silver_stream.query.stop()
    assert dict(collect_tuples(lakehouse.row_counts(), "layer", "row_count")) == {
        "bronze": 3,
        "silver": 2,
    }
