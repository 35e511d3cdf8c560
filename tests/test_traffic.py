"""Tests for shuffle volume and partition skew in jobs that run on stored tables."""

import json
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.lakehouse import Lakehouse
from kerbside.operators.dedup import distinct_by_time
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.plans.layers.silver import quarantine
from kerbside.plans.maintenance import queries, repairs
from kerbside.plans.maintenance.compaction import compact
from kerbside.plans.maintenance.erasure import erase_passengers
from kerbside.plans.maintenance.salvage import repair_quarantine
from kerbside.schemas import BRONZE_SCHEMA, DATE_PARTS, EVENT_KEY, OUTBOX_SCHEMA
from kerbside.sources.dated import quarantine_table, silver_table
from tests.comparing import assert_same_rows
from tests.rows import (
    list_data_files,
    make_event,
    make_df,
    make_message,
    collect_tuples,
    write_dataset,
)

HISTORY_ROW_COUNT = 12_000
HISTORY_DATES = [f"2026-01-{day:02d}" for day in range(1, 13)]
HISTORY_EVENTS = [
    make_event(
        f"r{n}",
        "requested",
        f"{HISTORY_DATES[n % 12]}T10:{n % 59:02d}:30",
        passenger_id=f"p{n}",
    )
    for n in range(HISTORY_ROW_COUNT)
]


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session without automatic broadcast joins, to mimic production-sized tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def silver(spark, tmp_path):
    table = silver_table(spark, str(tmp_path / "silver"))
    table.append(make_df(spark, HISTORY_EVENTS))
    return table


@contextmanager
def _measure_shuffle_writes(spark):
    """Count the shuffle records written by jobs started inside the block.

    The total is stored in the yielded object's ``rows`` attribute on exit.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages from the status store first. These wrote no records.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    metrics.rows = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    )


def _get_partition_sizes(df) -> list[int]:
    return [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize(
    "most_words, most_candidates", [(2**20, 1600), (2, HISTORY_ROW_COUNT)]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr("kerbside.operators.screening._MOST_WORDS", most_words)
    df = spark.range(HISTORY_ROW_COUNT).selectExpr("id", "nullif(id, 0) as key")
    keys_df = df.filter("id < 1000").selectExpr("int(key) as key")
    candidates, non_candidates = (
        collect_tuples(split_df, "id")
        for split_df in split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert sorted(candidates + non_candidates) == [
        (n,) for n in range(HISTORY_ROW_COUNT)
    ]
    assert (
        all(n >= 1000 for (n,) in non_candidates) and len(candidates) <= most_candidates
    )


def test_distinct_by_time_balances_partitions_despite_key_and_time_skew(spark):
    burst_events = [
        make_event(f"b{n}", "requested", HISTORY_DATES[3])
        for n in range(HISTORY_ROW_COUNT // 2)
    ]
    distinct_events = [
        *HISTORY_EVENTS,
        *burst_events,
        HISTORY_EVENTS[0] | {"fare": 1.0},
        make_event(None, None, None),
    ]
    skewed_df = make_df(
        spark,
        [
            *distinct_events,
            *distinct_events[-9:],
            *HISTORY_EVENTS[:99],
            *[HISTORY_EVENTS[5]] * HISTORY_ROW_COUNT,
        ],
    )
    result_df = distinct_by_time(skewed_df, "event_time", EVENT_KEY, rows_per_task=1000)
    assert_same_rows(result_df, make_df(spark, distinct_events))
    assert max(_get_partition_sizes(result_df)) < 1500


def test_merge_across_all_dates_shuffles_history_once(spark, tmp_path):
    new_events = [
        make_event("new", "requested", f"{day}T10:{minute}")
        for day in HISTORY_DATES
        for minute in ("00", "59")
    ]
    messages = [
        make_message(n, "2026-02-01", row)
        for n, row in enumerate([*new_events, HISTORY_EVENTS[0]])
    ]
    dataset_dir = write_dataset(
        tmp_path,
        ride_events=HISTORY_EVENTS + HISTORY_EVENTS[:9],
        ride_payloads=messages,
    )
    with _measure_shuffle_writes(spark) as shuffle_metrics:
        result = collect_tuples(
            queries.silver_merge(spark, dataset_dir), "ride_id", "inserted"
        )
    assert len(result) == HISTORY_ROW_COUNT + len(new_events)
    assert all(inserted == (ride_id == "new") for ride_id, inserted in result)
    assert 0 < shuffle_metrics.rows < 1.4 * HISTORY_ROW_COUNT


def test_compaction_writes_one_file_per_task(spark, silver):
    silver.append(make_df(spark, HISTORY_EVENTS[: len(HISTORY_DATES)]))
    compact(silver, rows_per_file=400)
    task_ids = [name.partition("part-")[2][:5] for name in list_data_files(silver.path)]
    assert len(task_ids) == len(set(task_ids)) == 3 * len(HISTORY_DATES)
    assert_same_rows(silver.read().drop(*DATE_PARTS), make_df(spark, HISTORY_EVENTS))


def test_upsert_across_all_dates_shuffles_few_unaffected_events(spark, silver):
    corrections = [
        row | {"fare": 1.0, "outbox_id": n} for n, row in enumerate(HISTORY_EVENTS[:24])
    ]
    with _measure_shuffle_writes(spark) as shuffle_metrics:
        repairs.upsert_outbox(silver, make_df(spark, corrections, OUTBOX_SCHEMA))
    assert_same_rows(
        silver.read().drop(*DATE_PARTS),
        make_df(spark, corrections + HISTORY_EVENTS[24:]),
    )
    assert 0 < shuffle_metrics.rows < HISTORY_ROW_COUNT / 4
    assert len(list_data_files(silver.path)) <= 2 * len(HISTORY_DATES)


def test_erasure_across_all_dates_shuffles_few_unaffected_rows(spark, tmp_path):
    # Use a single ride ID so the gold layer's distinct ride count adds negligible shuffle volume.
    lakehouse = Lakehouse(spark, str(tmp_path))
    events = [row | {"ride_id": "r"} for row in HISTORY_EVENTS]
    messages = [make_message(n, row["event_time"], row) for n, row in enumerate(events)]
    lakehouse.bronze.append(make_df(spark, messages, BRONZE_SCHEMA))
    lakehouse.silver.append(make_df(spark, events))
    with _measure_shuffle_writes(spark) as shuffle_metrics:
        erase_passengers(lakehouse, make_df(spark, events[:24]))
    expected_messages = [row | {"payload": None} for row in messages[:24]] + messages[
        24:
    ]
    assert_same_rows(
        lakehouse.bronze.read().drop(*DATE_PARTS),
        make_df(spark, expected_messages, BRONZE_SCHEMA),
    )
    assert_same_rows(
        lakehouse.silver.read().drop(*DATE_PARTS), make_df(spark, events[24:])
    )
    assert 0 < shuffle_metrics.rows < HISTORY_ROW_COUNT / 2


def test_quarantine_repair_across_all_dates_shuffles_few_stored_events(
    spark, silver, tmp_path
):
    # Synthetic payloads with deliberately day-first timestamps. Only the first is already stored.
    timestamps = [
        f"{day[-2:]}/01/2026 10h{minute}"
        for day in HISTORY_DATES
        for minute in ("00", "59")
    ]
    payloads = [
        json.dumps({"ride_id": "r0", "status": "requested", "timestamp": t})
        for t in timestamps
    ]
    messages = [
        make_message(n, "2026-02-01", payload) for n, payload in enumerate(payloads)
    ]
    rejected_table = quarantine_table(spark, str(tmp_path / "rejected"))
    quarantine(make_df(spark, messages, BRONZE_SCHEMA), rejected_table)
    with _measure_shuffle_writes(spark) as shuffle_metrics:
        outcomes = dict(
            collect_tuples(
                repair_quarantine(rejected_table, silver), "msg_offset", "outcome"
            )
        )
    assert outcomes == dict.fromkeys(range(len(payloads)), "inserted") | {
        0: "duplicate"
    }
    assert 0 < shuffle_metrics.rows < HISTORY_ROW_COUNT / 4
