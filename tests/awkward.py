"""Synthetic tables that cover every edge case in a few thousand rows.

Timestamps fall on a coarse grid and locations on a few points, so ties and boundary values are
common. The data is skewed towards one ride, one driver and one passenger.
"""

import datetime as dt
import json
import random

from kerbside.schemas import ROUTE_FIELDS, ACTIVE_STATUSES, STATUSES
from tests.rows import at, make_event, make_message, to_payload

NAN, INF = float("nan"), float("inf")

_DRIVERS = ["fleet"] * 5 + [
    "a",
    "A",
    "a ",
    "",
    "\x00",
    "same",
    "é",
    "\U0001f695",
    "ｚ",
    None,
]
_PASSENGERS = ["company"] * 5 + ["p", "q", "P", "", "same", "r", "s", None]
_INVALID_STATUSES = ["COMPLETED", "canceled", " requested", ""]
_FARES = [
    8.0,
    10.0,
    10.01,
    12.5,
    11.125,
    13.335,
    14.0,
    12.0,
    11.0,
    0.0,
    -10.0,
    1200.0,
    None,
]
_RATINGS = [1.0, 4.2, 4.25, 4.5, 5.0, 5.0, 3.0, 0.0, 10.0, None]
_POINTS = [(-23.55, -46.63)] * 6 + [
    (-23.5512, -46.6311),
    (-23.5485, -46.6295),
    (-23.553, -46.633),
    (-23.6, -46.7),
    (-23.68, -46.82),
    (-23.46, -46.36),
    (-23.459999, -46.5),
    (0.0, 0.0),
    (None, -46.6),
    (None, None),
    (NAN, -46.6),
    (-23.5, -INF),
]
_DAYS = ["2025-12-31"] * 16 + ["2025-12-24", "2025-12-28", "2026-02-01"]
_DAYS += ["0001-01-02", "1582-10-09", "1969-12-31", "2000-01-01"]
_DAYS += [f"2026-01-{day:02}" for day in (1, 2, 3, 4, 5, 6, 7, 9, 12, 13, 14, 20, 31)]
_STEP_SECONDS = [
    1e-6,
    30,
    60,
    60,
    300,
    300,
    600,
    600,
    1800,
    3600,
    7200,
    21600,
    -60,
    -900,
]

# Intentionally malformed payloads.
_MALFORMED_PAYLOADS = [
    None,
    "",
    " \n\t",
    "ping",
    "[]",
    "{}",
    "null",
    "12",
    '{"ride_id": "cut", "sta',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_events(rng, "r", 500)
    incoming = _generate_events(rng, "n", 40) + rng.sample(history, 150)
    messages = _generate_messages(
        rng, incoming + [_perturb_row(rng, row) for row in rng.choices(incoming, k=150)]
    )
    outbox_events = incoming + [
        _perturb_row(rng, row) for row in rng.choices(incoming, k=200)
    ]
    rng.shuffle(outbox_events)
    history_with_duplicates = history + rng.choices(history, k=150) + [history[3]] * 300
    rng.shuffle(history_with_duplicates)
    return {
        "ride_events": history_with_duplicates,
        "ride_messages": messages[150:],
        "ride_payloads": messages[:350] + rng.choices(messages[:350], k=40),
        "ride_outbox": [
            row | {"outbox_id": 3 * i} for i, row in enumerate(outbox_events)
        ],
        "quality_rules": _build_rules(),
    }


def _generate_events(rng: random.Random, prefix: str, num_rides: int) -> list[dict]:
    events_by_key = {}
    for i in range(num_rides):
        ride_id = (
            rng.choice(["stuck", "stuck", ""])
            if rng.random() < 0.15
            else f"{prefix}{i}"
        )
        event_time = at(f"{rng.choice(_DAYS)}T23:00") + dt.timedelta(
            seconds=30 * rng.randrange(160)
        )
        ride_fields = _generate_ride_fields(rng)
        statuses = [*ACTIVE_STATUSES, "completed"]
        if rng.random() < 0.25:
            statuses = [*ACTIVE_STATUSES[: rng.randrange(4)], "cancelled"]
        for _ in range(rng.choice([0, 0, 0, 1, 4])):
            statuses.insert(
                rng.randint(0, len(statuses)), rng.choice(STATUSES + _INVALID_STATUSES)
            )
        for status in statuses:
            event_fields = (
                _generate_ride_fields(rng) if rng.random() < 0.1 else ride_fields
            )
            is_rated = status == "completed" or rng.random() < 0.02
            row = make_event(
                ride_id,
                status,
                event_time,
                **event_fields | ({} if is_rated else {"rating": None}),
            )
            events_by_key.setdefault((ride_id, event_time), row)
            event_time += dt.timedelta(seconds=rng.choice(_STEP_SECONDS))
    return list(events_by_key.values())


def _generate_ride_fields(rng: random.Random) -> dict:
    driver_id = rng.choice(_DRIVERS)
    non_finite = [NAN, INF] * 2 if driver_id == "é" else []
    origin, destination = rng.sample(_POINTS, 2)
    return dict(zip(ROUTE_FIELDS, origin + destination)) | {
        "driver_id": driver_id,
        "passenger_id": rng.choice(_PASSENGERS),
        "fare": rng.choice(_FARES + non_finite),
        "rating": rng.choice(_RATINGS + non_finite),
    }


def _perturb_row(rng: random.Random, row: dict) -> dict:
    overrides = [
        {},
        {},
        {"fare": 99.5},
        {"fare": None},
        {"status": "cancelled"},
        {"status": "completed", "driver_id": "newcomer"},
        {"dest_lat": -23.5, "dest_lon": -46.5},
        {rng.choice(["ride_id", "status", "event_time"]): None},
    ]
    return row | rng.choice(overrides)


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {},
        {"fare": "12.5"},
        {"dest_lat": -23.5},
        {"passenger_id": 42},
    ]
    overrides += [
        {"note": "olá \U0001f695", "shared": True, "tags": [1], "car": {"fare": "x"}}
    ]
    payloads = [
        json.dumps(json.loads(to_payload(row)) | rng.choice(overrides))
        for row in events
    ]
    payloads += _MALFORMED_PAYLOADS * 3
    rng.shuffle(payloads)

    messages, offsets = [], {}
    for payload in payloads:
        partition_topic = rng.choice([0, 0, 0, 1, 2]), rng.choice(
            ["ride-events"] * 5 + ["Ride-Events"]
        )
        step = rng.choice([1] * 40 + [2, 7, 10**6, 10**11])
        offsets[partition_topic] = offsets.get(partition_topic, 131_000) + step
        timestamp = at("2025-12-31T22:00") + dt.timedelta(
            minutes=30 * rng.randrange(60)
        )
        messages.append(
            make_message(offsets[partition_topic], timestamp, payload, *partition_topic)
        )
    return messages


def _build_rules() -> list[dict]:
    rules = [
        ("driver_id", "not_null", None, None, None),
        ("driver_id", "not_null", None, None, None),
        ("driver_id", "unique", None, None, None),
        ("driver_id", "unique", 1.0, None, None),
        ("event_time", "unique", None, None, None),
        ("fare", "unique", None, None, None),
        ("fare", "range", 8.0, 14.0, None),
        ("fare", "range", None, None, None),
        ("dest_lon", "range", -INF, -46.5, None),
        ("status", "accepted_values", None, None, [*STATUSES, None, "it's"]),
        ("driver_id", "accepted_values", None, None, []),
        ("driver_id", "accepted_values", None, None, None),
        ("status", "range", 0.0, 1.0, None),
        ("fare", "accepted_values", None, None, ["8.0"]),
        ("Fare", "not_null", None, None, None),
        ("fare", "NOT_NULL", None, None, None),
    ]
    columns = ("column_name", "rule_kind", "min_value", "max_value", "allowed_values")
    return [
        dict(zip(columns, rule), rule_id=rule_id) for rule_id, rule in enumerate(rules)
    ]
