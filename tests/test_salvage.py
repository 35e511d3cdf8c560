"""Tests for recovering events from the quarantine table."""

import json

from kerbside.cli import main
from kerbside.plans.layers.silver import quarantine
from kerbside.plans.maintenance.salvage import repair_quarantine
from kerbside.schemas import BRONZE_SCHEMA
from kerbside.sources.dated import quarantine_table, silver_table
from tests.rows import (
    at,
    list_data_files,
    make_event,
    make_df,
    make_message,
    collect_tuples,
)


def _text(ride_id, event_time, status="requested", **fields):
    return json.dumps(
        {"ride_id": ride_id, "status": status, "timestamp": event_time, **fields}
    )


# Deliberately malformed payloads and their expected outcomes.
CASES = [
    (f" [{_text('a', '2026-01-06T10:00:00', fare=float('nan'))}]\n", "inserted"),
    (_text("a", "2026-01-06T10:00:00").replace("ride_id", r"Ride_ID"), "duplicate"),
    (
        f"[{_text('b', '06/01/2026 20h05').replace('timestamp', 'TimeStamp')}]",
        "inserted",
    ),
    (_text("stored", "06/01/2026 20h05"), "duplicate"),
    (_text("stored", "06/01/2026 20h06"), "inserted"),
    (f"[{_text('stored', '2026-01-06T20:05:10')}]", "inserted"),
    (f"[{_text('stored', '2026-01-06T20:05:30', 'accepted')}]", "duplicate"),
    (_text("c", "31/02/2026 20h05"), "unrecoverable"),
    (_text("c", "06/01/2026 24h00"), "unrecoverable"),
    (_text("c", "6/01/2026 20h05"), "unrecoverable"),
    (f"[{_text('c', '2026-01-06T10:00:00')}, {{}}]", "unrecoverable"),
    (f"[[{_text('c', '2026-01-06T10:00:00')}]]", "unrecoverable"),
    (_text("c", "06/01/2026 20h05")[:-1], "unrecoverable"),
    (None, "unrecoverable"),
]


def test_each_recoverable_event_is_inserted_once(spark, tmp_path):
    silver = silver_table(spark, f"{tmp_path}/silver")
    silver.append(
        make_df(spark, [make_event("stored", "requested", "2026-01-06T20:05:30")])
    )
    rejected_table = quarantine_table(spark, f"{tmp_path}/rejected")
    files_before = list_data_files(silver.path)
    messages = [
        make_message(n, "2026-01-07T00:00", payload)
        for n, (payload, _) in enumerate(CASES)
    ]
    quarantine(make_df(spark, messages, BRONZE_SCHEMA), rejected_table)

    report_df = repair_quarantine(rejected_table, silver).orderBy("msg_offset")
    outcomes, ride_ids, event_times = zip(
        *collect_tuples(report_df, "outcome", "ride_id", "event_time")
    )
    assert list(outcomes) == [outcome for _, outcome in CASES]
    assert event_times[2] == at("2026-01-06T20:05") and set(ride_ids[7:]) == {None}

    assert (
        main(
            ["salvage", "--table", rejected_table.path, "--silver", silver.path], spark
        )
        == 0
    )
    assert silver.read().count() == 5 and files_before < list_data_files(silver.path)
    assert rejected_table.read().count() == len(CASES)
