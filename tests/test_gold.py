"""Tests for gold tables against hand-computed results, plus checks, profiling and the catalog."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from kerbside.lakehouse import Lakehouse
from kerbside.operators import profiling
from kerbside.operators.checks import NOT_NULL, UNIQUE, Rule
from kerbside.plans.gold import queries
from kerbside.plans.gold.refresh import (
    compute_coverage,
    read_gold,
    refresh_gold,
    register_gold,
)
from kerbside.plans.quality import catalog, checks
from kerbside.schemas import MESSAGE_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.files import Location
from kerbside.sources.frames import create_literal_df
from kerbside.sources.topic import FolderTopic
from kerbside.statements import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    add_file,
    make_event,
    get_executed_plan,
    make_df,
    make_message,
    collect_tuples,
)

EVENTS = [
    make_event("a", "requested", "2024-03-01T08:00", driver_id="d1", fare=10.0),
    make_event(
        "a", "completed", "2024-03-01T08:20", driver_id="d1", fare=10.0, rating=4.0
    ),
    make_event(
        "a", "completed", "2024-03-01T08:20", driver_id="d1", fare=10.0, rating=4.0
    ),
    make_event(
        "b", "completed", "2024-03-01T09:00", driver_id="d1", fare=10.01, rating=4.5
    ),
    make_event("c", "completed", "2024-03-01T09:30", driver_id="d2", fare=30.0),
    make_event("d", "completed", "2024-03-01T09:40", driver_id="d3", rating=5.0),
    make_event("e", "cancelled", "2024-03-01T23:59"),
    make_event("e", "cancelled", "2024-03-02T00:01"),
    make_event("e", "cancelled", "2024-03-02T00:02"),
    make_event("f", None, "2024-03-02T10:00", driver_id="d1", fare=12.0),
]


@pytest.fixture(scope="module")
def worked_case(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    contents = [*EVENTS, "made-up text that is not JSON"]
    messages = [
        make_message(offset, "2024-03-03", content)
        for offset, content in enumerate(contents)
    ]
    add_file(root / "topic", messages, MESSAGE_SCHEMA)
    lakehouse = Lakehouse(spark, str(root))
    lakehouse.ingest(FolderTopic(spark, str(root / "topic")).read_stream())
    return lakehouse, *lakehouse.refresh()


def test_gold_tables_match_hand_computed_results(worked_case):
    lakehouse, gold, check_results_df = worked_case
    layer_counts = [
        (layer, date.day, count)
        for layer, date, count in collect_tuples(lakehouse.row_counts())
    ]
    assert sorted(layer_counts) == [
        ("bronze", 3, 11),
        ("silver", 1, 6),
        ("silver", 2, 2),
    ]

    gold_rows = {name: sorted(collect_tuples(df)) for name, df in gold.items()}
    assert [row[0] for row in gold_rows["completed_rides"]] == ["a", "b", "c"]
    assert [row[0] for row in gold_rows["cancelled_rides"]] == ["e", "e", "e"]
    assert gold_rows["driver_summary"] == [
        ("d1", 2, 20.01, 10.01, 4.25),
        ("d2", 1, 30.0, 30.0, None),
    ]
    assert gold_rows["driver_ratings"] == [("d1", 2, 4.25, 4.0, 4.5)]
    assert gold_rows["hourly_demand"] == [
        (0, 2, 0, 2),
        (8, 2, 1, 0),
        (9, 3, 3, 0),
        (23, 1, 0, 1),
    ]
    assert gold_rows["daily_cancellation_rate"] == [
        (2024, 3, 1, 6, 5, 1, 20.0),
        (2024, 3, 2, 2, 1, 2, 200.0),
    ]
    assert check_results_df.count() == 15
    assert collect_tuples(check_results_df.filter("not passed")) == [
        ("cancelled_rides", "ride_id", "unique", 1, False)
    ]


def test_catalog_discovers_tables_and_timestamps_entries(spark, worked_case, tmp_path):
    lakehouse, gold, _ = worked_case
    spark.range(4).write.parquet(f"{lakehouse.root}/gold/newcomer")
    catalog.refresh_catalog(
        lakehouse.silver.read(), f"{lakehouse.root}/gold", str(tmp_path)
    )

    entries = {
        path.parent.name.removeprefix("table_name="): json.loads(path.read_text())
        for path in Path(tmp_path).glob("*/*.json")
    }
    assert entries.keys() == {*gold, "newcomer", "ride_events"}
    assert len({entry["generated_at"] for entry in entries.values()}) == 1
    assert entries["newcomer"]["row_count"] == 4
    for name, entry in entries.items():
        has_description = {
            "description" in metadata for metadata in (entry, *entry["columns"])
        }
        assert has_description == {name != "newcomer"}
    null_pcts = {
        c["column_name"]: c["null_pct"] for c in entries["ride_events"]["columns"]
    }
    assert [null_pcts[name] for name in ("driver_id", "fare", "rating")] == [
        37.5,
        50.0,
        62.5,
    ]
    assert set(entries["ride_events"]["high_null_columns"]) == {
        n for n in null_pcts if null_pcts[n]
    }


def test_refresh_replaces_tables_and_views(spark, tmp_path):
    refresh_gold(make_df(spark, EVENTS[:6]), str(tmp_path))
    gold = refresh_gold(make_df(spark, EVENTS[6:9]), str(tmp_path))
    assert dict(
        collect_tuples(compute_coverage(gold), "table_name", "rows_covered")
    ) == {
        "completed_rides": 0,
        "cancelled_rides": 3,
        "driver_summary": 0,
        "driver_ratings": 0,
        "hourly_demand": 3,
        "daily_cancellation_rate": 3,
    }
    assert spark.sql("select * from cancelled_rides").count() == 3


@pytest.mark.parametrize("failing", ["build", "swap"])
def test_failed_refresh_preserves_all_existing_tables(
    spark, tmp_path, monkeypatch, failing
):
    def snapshot_gold():
        return {
            name: set(collect_tuples(df))
            for name, df in read_gold(spark, str(tmp_path)).items()
        }

    def fail_driver_summary_move(source, target, original_move=Location.move_to):
        if source.path.endswith("new/driver_summary"):
            raise OSError("made-up failure")
        original_move(source, target)

    refresh_gold(make_df(spark, EVENTS[:8]), str(tmp_path))
    before = snapshot_gold()
    events_df = make_df(spark, EVENTS[3:9]).repartition(2)
    if failing == "build":
        events_df = events_df.withColumn(
            "rating", raise_error(lit("made-up failure")).cast("double")
        )
    else:
        monkeypatch.setattr(Location, "move_to", fail_driver_summary_move)
    with pytest.raises(Exception, match="made-up failure"):
        refresh_gold(events_df, str(tmp_path))
    assert snapshot_gold() == before and len(before) == 6 and all(before.values())


def test_registered_tables_have_descriptions_and_reflect_refreshes_across_sessions(
    spark, tmp_path
):
    refresh_gold(make_df(spark, EVENTS[:6]), str(tmp_path))
    register_gold(spark, str(tmp_path), "rides")
    refresh_gold(make_df(spark, EVENTS[6:9]), str(tmp_path))

    other_session = spark.newSession()
    assert other_session.table("rides.cancelled_rides").count() == 3
    tables = other_session.catalog.listTables("rides")
    columns = [
        c
        for table in tables
        for c in other_session.catalog.listColumns(f"rides.{table.name}")
    ]
    assert len(tables) == 6 and all(entry.description for entry in tables + columns)


def test_large_rule_table_is_evaluated_in_batches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(checks, "RULES_PER_PLAN", 4)
    dataset = Dataset(spark, awkward_dir)
    check_results_df = checks.run_rule_table(dataset.events(), dataset.rules())
    assert_same_rows(
        check_results_df, run_sql(load_statement("rule_checks"), awkward_dir)
    )


def test_reports_are_sorted(spark, sample_dir):
    for query in (queries.hourly_demand, queries.daily_cancellation_rate):
        rows = collect_tuples(query(spark, sample_dir))
        assert rows == sorted(rows)
    ratings = collect_tuples(queries.driver_ratings(spark, sample_dir), "avg_rating")
    assert ratings == sorted(ratings, reverse=True)


def test_unique_counts_duplicated_values_and_not_null_counts_null_rows(spark):
    df = create_literal_df(spark, **{"a.b": ["x", "x", "x", "", "", "X", None, None]})
    check_results_df = checks.run_checks(
        {"t": df}, {"t": [Rule("a.b", UNIQUE), Rule("a.b", NOT_NULL)]}
    )
    assert dict(collect_tuples(check_results_df, "rule_kind", "failures")) == {
        UNIQUE: 2,
        NOT_NULL: 2,
    }


def test_all_valid_rules_pass_on_empty_table(spark, awkward_dir):
    check_results_df = checks.run_rule_table(
        make_df(spark, []), Dataset(spark, awkward_dir).rules()
    )
    assert set(collect_tuples(check_results_df, "failures", "outcome")) == {
        (0, "pass"),
        (None, "invalid"),
    }


def test_profile_handles_arbitrary_column_names_and_types(spark):
    columns = {"a.b `c`": [1, 2], "d": [Decimal("1.5"), None], "e": [[1.0], []]}
    df = create_literal_df(spark, **columns).withColumn(
        "row_count", lit(None).cast("float")
    )
    assert collect_tuples(profiling.profile(df)) == [
        ("a.b `c`", 1, "bigint", 2, 0, 0.0, 1.0, 2.0, 1.5),
        ("d", 2, "decimal(2,1)", 2, 1, 50.0, 1.5, 1.5, 1.5),
        ("e", 3, "array<double>", 2, 0, 0.0, None, None, None),
        ("row_count", 4, "float", 2, 2, 100.0, None, None, None),
    ]


def test_high_null_columns_must_exceed_ten_percent_after_rounding(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 10004, null, 1) as rounds_to_limit",
        "if(id < 10005, null, 1) as just_above",
    )
    flagged_df = profiling.high_null_columns(df)
    assert collect_tuples(flagged_df, "column_name", "null_pct") == [
        ("just_above", 10.01)
    ]


def test_profile_scans_once(spark, sample_dir):
    assert (
        get_executed_plan(profiling.profile(Dataset(spark, sample_dir).events())).count(
            "FileScan"
        )
        == 1
    )
