"""Tests that passenger erasure removes only matching data and resumes after an interruption."""

import pyarrow.parquet as pq
import pytest

from kerbside.cli import main
from kerbside.lakehouse import Lakehouse
from kerbside.plans.gold.refresh import read_gold, refresh_gold
from kerbside.plans.layers.silver import quarantine
from kerbside.plans.maintenance.erasure import erase_passengers
from kerbside.schemas import BRONZE_SCHEMA, EVENT_SCHEMA
from kerbside.sources import dated
from tests.rows import (
    add_file,
    list_data_files,
    make_event,
    make_df,
    make_message,
    collect_tuples,
)

ERASED_PASSENGER_ID = "forget-me"
EVENTS = [
    make_event(
        "a",
        "completed",
        "2026-01-01T10:00",
        driver_id="d",
        passenger_id=ERASED_PASSENGER_ID,
        fare=10.0,
    ),
    make_event(
        "b",
        "completed",
        "2026-01-01T11:00",
        driver_id="d",
        passenger_id="Forget-me",
        fare=7.0,
    ),
    make_event("c", "cancelled", "2026-01-02T10:00", passenger_id=ERASED_PASSENGER_ID),
    make_event("d", "cancelled", "2026-01-03T10:00", passenger_id=""),
    make_event("e", "cancelled", "2026-01-03T11:00"),
]
# Deliberately malformed payloads. Only the first contains the ID enclosed in double quotes.
MALFORMED_PAYLOADS = [
    f'{{"passenger_id": "{ERASED_PASSENGER_ID}", "sta',
    f'{ERASED_PASSENGER_ID}"x"{ERASED_PASSENGER_ID}',
    None,
]


def test_interrupted_erasure_completes_on_rerun(spark, tmp_path, monkeypatch):
    root = tmp_path / "lake"
    lakehouse = Lakehouse(spark, str(root))
    messages = [
        make_message(offset, event["event_time"], event)
        for offset, event in enumerate(EVENTS)
    ]
    invalid_payloads = [*MALFORMED_PAYLOADS, '{"passenger_id": 42}']
    messages += [
        make_message(offset, "2026-01-02T12:00", text)
        for offset, text in enumerate(invalid_payloads, start=5)
    ]
    lakehouse.bronze.append(make_df(spark, messages, BRONZE_SCHEMA))
    quarantine(lakehouse.bronze.read(), lakehouse.quarantine)
    lakehouse.silver.append(make_df(spark, EVENTS))
    refresh_gold(lakehouse.silver.read(), lakehouse.gold_root)
    requests = [
        {"passenger_id": passenger_id}
        for passenger_id in (ERASED_PASSENGER_ID, ERASED_PASSENGER_ID, "42", "", None)
    ]
    add_file(tmp_path / "requests", requests, EVENT_SCHEMA)

    def list_unaffected_files():
        return {
            f
            for layer in ("bronze", "silver")
            for f in list_data_files(root / layer)
            if "y=3" in f
        }

    def raise_interrupted(*_):
        raise InterruptedError

    files_before = list_unaffected_files()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dated, "replace_table", raise_interrupted)
        erase_passengers(lakehouse, make_df(spark, requests))
    assert (
        main(
            ["erase", "--root", str(root), "--input", str(tmp_path / "requests")], spark
        )
        == 0
    )

    assert files_before and list_unaffected_files() == files_before
    assert sorted(collect_tuples(lakehouse.silver.read(), "ride_id")) == [
        ("b",),
        ("d",),
        ("e",),
    ]
    payloads = dict(collect_tuples(lakehouse.bronze.read(), "msg_offset", "payload"))
    assert len(payloads) == 9 and {
        offset for offset, text in payloads.items() if text
    } == {1, 3, 4, 6}
    assert collect_tuples(
        read_gold(spark, lakehouse.gold_root)["driver_summary"], "revenue"
    ) == [(7.0,)]
    for file in root.rglob("part-*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert row.get(
                "passenger_id"
            ) != ERASED_PASSENGER_ID and f'"{ERASED_PASSENGER_ID}"' not in (
                row.get("payload") or ""
            )
