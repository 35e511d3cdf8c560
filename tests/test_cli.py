"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import pytest

from kerbside import registry
from kerbside.cli import EXIT_CHECK_FAILED, main
from kerbside.schemas import EVENT_SCHEMA, OUTBOX_SCHEMA, RULE_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import add_file, make_event, make_df, collect_tuples

COMPLETED_EVENT = make_event(
    "a", "completed", "2026-01-01T10:00", driver_id="d", passenger_id="p", fare=10.0
)
CANCELLED_EVENT = make_event("b", "cancelled", "2026-01-02T10:00")


@pytest.fixture
def kerbside(spark, tmp_path):
    """Write sample events and return a CLI runner that expands ``@`` to ``tmp_path``."""
    add_file(
        tmp_path / "events",
        [
            COMPLETED_EVENT,
            COMPLETED_EVENT,
            CANCELLED_EVENT,
            make_event(None, None, None),
        ],
        EVENT_SCHEMA,
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_pipeline_runs_end_to_end(spark, tmp_path, kerbside):
    for command in [
        "publish --input @/events --topic @/topic",
        "bronze --topic @/topic --bronze @/bronze --checkpoint @/c1 --option maxFilesPerTrigger=1",
        "publish --input @/events --topic @/topic",
        "catch-up --topic @/topic --bronze @/bronze",
        "silver --bronze @/bronze --silver @/silver --checkpoint @/c2",
        "merge --bronze @/bronze --silver @/silver",
        "backfill --bronze @/bronze --silver @/silver",
        "compact --silver @/silver",
        "replay --bronze @/bronze --silver @/replayed",
        "feed --bronze @/bronze --silver @/fed --checkpoint @/c3",
        "compact --silver @/fed --into @/packed",
        "watch-events ride_state --silver @/silver --table @/state --checkpoint @/c6",
        "quarantine --bronze @/bronze --table @/quarantine",
        "gold --silver @/silver --gold @/gold --summaries @/current",
        "show --table @/current/driver_summary --key driver_id --output @/dimension",
        "check --gold @/gold",
        "catalog --silver @/silver --gold @/gold --catalog @/catalog",
        "audit offset_gap_audit --bronze @/bronze",
        "reconcile --bronze @/bronze --silver @/silver",
        "active-counts --silver @/silver --table @/days --dates 2026-01-01 2026-01-01",
        "active-counts --silver @/silver --table @/days --dates 2026-01-02 2026-01-02 --output @/n",
        "profile --input @/bronze",
        "report ride_lifecycle --silver @/silver --dates 2026-01-02 2026-01-09 --output @/report",
        "predict demand_forecast --silver @/silver --score-from 2026-01-05",
        "watch-topic topic_health --topic @/topic --table @/health --checkpoint @/c4",
        "watch-drivers --silver @/silver --table @/live --checkpoint @/c5",
        "show --table @/live --key driver_id --output @/totals",
    ]:
        assert kerbside(command) == 0, command

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name)).drop("arrival")

    row_counts = {
        name: read_table(name).count()
        for name in ("bronze", "silver", "quarantine", "report")
    }
    assert row_counts == {"bronze": 8, "silver": 2, "quarantine": 2, "report": 1}
    assert collect_tuples(read_table("n").filter("grain = 'all'"), "ride_estimate") == [
        (2,)
    ]
    assert_same_rows(read_table("replayed"), read_table("silver"))
    assert_same_rows(read_table("fed"), read_table("silver"))
    assert_same_rows(read_table("packed"), read_table("silver"))
    assert_same_rows(read_table("totals"), read_table("gold/driver_summary"))
    assert_same_rows(read_table("dimension"), read_table("gold/driver_summary"))


def test_failed_checks_set_exit_code_for_check_but_not_run(spark, tmp_path, kerbside):
    add_file(
        tmp_path / "events",
        [make_event("b", "cancelled", "2026-01-02T10:01")],
        EVENT_SCHEMA,
    )
    kerbside("publish --input @/events --topic @/topic")
    for _attempt in range(2):
        assert kerbside("run --topic @/topic --root @/lake --format orc") == 0
        assert spark.read.orc(str(tmp_path / "lake/gold/cancelled_rides")).count() == 2
    assert kerbside("check --gold @/lake/gold --format orc") == EXIT_CHECK_FAILED


def test_import_apply_and_rules_commands(spark, tmp_path, kerbside):
    legacy_df = make_df(spark, [COMPLETED_EVENT, CANCELLED_EVENT]).withColumnRenamed(
        "event_time", "timestamp"
    )
    legacy_df.write.parquet(str(tmp_path / "old"))
    add_file(
        tmp_path / "outbox",
        [CANCELLED_EVENT | {"outbox_id": 1, "fare": 8.0}],
        OUTBOX_SCHEMA,
    )
    rule = {"rule_id": 1, "column_name": "fare", "rule_kind": "not_null"}
    add_file(tmp_path / "rules", [rule], RULE_SCHEMA)

    kerbside("import --input @/old --silver @/silver")
    kerbside("apply --input @/outbox --silver @/silver --new-only")
    assert kerbside("rules --silver @/silver --input @/rules") == EXIT_CHECK_FAILED
    kerbside("apply --input @/outbox --silver @/silver --summaries @/current")
    assert kerbside("rules --silver @/silver --input @/rules") == 0
    assert sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "silver")), "fare")
    ) == [(8,), (10,)]


@pytest.mark.parametrize(
    "line",
    [
        "gold --silver @/typo --gold @/gold",
        "check --gold @/typo",
        "report nonsense --silver @",
    ],
)
def test_invalid_arguments_exit_with_usage_error_and_write_nothing(
    tmp_path, kerbside, line
):
    with pytest.raises(SystemExit) as exc_info:
        kerbside(line)
    assert exc_info.value.code == 2
    assert [path.name for path in tmp_path.iterdir()] == ["events"]


def test_all_reports_are_available_through_query_command(kerbside, empty_dir, capsys):
    registered_names = {*registry.REPORTS, *registry.AUDITS, *registry.PREDICTIONS}
    assert registered_names <= registry.discover_queries().keys()
    assert kerbside(f"query hourly_demand --data {empty_dir}") == 0
    assert "hour_of_day" in capsys.readouterr().out
