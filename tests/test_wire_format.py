"""Tests for JSON serialization and parsing of events. The malformed payloads are synthetic."""

import json
import math

from pyspark.sql.functions import array, from_json, inline, lit
from pyspark.sql.types import StructType

from kerbside.functions.wire import WIRE_KEYS
from kerbside.operators.parsing import parse_payloads
from kerbside.plans.layers import queries
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.layers.publish import publish_events
from kerbside.plans.layers.silver import get_rejected_messages
from kerbside.plans.quality.ingestion import offset_gaps, schema_drift
from kerbside.schemas import BRONZE_SCHEMA, EVENT_FIELDS, MESSAGE_KEY, MESSAGE_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.frames import create_literal_df
from kerbside.sources.topic import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.comparing import assert_same_rows
from tests.rows import (
    at,
    make_event,
    get_executed_plan,
    make_df,
    make_message,
    to_payload,
    collect_tuples,
)


def _parse_field_values(spark, payloads, field, **options) -> list:
    parsed_df = parse_payloads(create_literal_df(spark, payload=payloads), **options)
    return [value for (value,) in collect_tuples(parsed_df, field)]


def _create_bronze_df(spark, payloads):
    rows = [
        make_message(offset, "2026-01-01", payload)
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, BRONZE_SCHEMA)


def test_timestamp_parsing(spark):
    cases = {
        '"2026-01-05T08:03:09.120001"': "2026-01-05T08:03:09.120001",
        '"2026-01-05T08:03:09"': "2026-01-05T08:03:09",
        '"2026-01-05T08:03"': "2026-01-05T08:03:00",
        '"2026-01-05T08:03:09.5Z"': "2026-01-05T08:03:09.500000",
        '"2026-01-05T08:03:09,123456789"': "2026-01-05T08:03:09.123456",
        '"2026-01-05T23:30:00-03:00"': "2026-01-06T02:30:00",
        '"2026-01-05T23:30+0530"': "2026-01-05T18:00:00",
        '"2026-01-05T23:30:00+01"': "2026-01-05T22:30:00",
        "1767225600": "2026-01-01T00:00:00",
        "-1": "1969-12-31T23:59:59",
        '"1767225600"': None,
        "1767225600.5": None,
        "1767225600000000000000": None,
        '"2026-02-30T00:00:00"': None,
        '"2026-01-05T25:00:00"': None,
        '"0000-01-01T00:00:00"': None,
        '"0001-01-01T00:00:00+05:00"': None,
        '"9999-12-31T23:00:00-05:00"': None,
        '"05/01/2026 08h03"': None,
        '"12:30:00"': None,
        '"2026"': None,
        '"now"': None,
        '""': None,
        "true": None,
    }
    payloads = [f'{{"timestamp": {raw_value}}}' for raw_value in cases]
    parsed = dict(zip(cases, _parse_field_values(spark, payloads, "event_time")))
    assert parsed == {raw_value: at(expected) for raw_value, expected in cases.items()}


def test_numeric_type_mismatch_nulls_only_that_field(spark):
    raw_values = [
        "NaN",
        "12",
        "1.25e1",
        '"12.5"',
        '"NaN"',
        '"Infinity"',
        '""',
        "true",
        "[1]",
        "{}",
    ]
    payloads = [f'{{"fare": {raw_value}, "ride_id": 77}}' for raw_value in raw_values]
    unquoted_nan, *fares = _parse_field_values(spark, payloads, "fare")
    assert math.isnan(unquoted_nan)
    assert fares == [12.0, 12.5] + [None] * 7
    assert set(_parse_field_values(spark, payloads, "ride_id")) == {"77"}


def test_truncated_and_non_object_payloads_parse_to_nulls(spark):
    full_payload = '{"ride_id": "a}", "fare": "x", "car": {"seats": [4]}, "status": "ok", "rating": 4}'
    payloads = [full_payload[:length] for length in range(len(full_payload))] + [
        f"[{full_payload}]",
        None,
    ]
    parsed = collect_tuples(parse_payloads(create_literal_df(spark, payload=payloads)))
    assert parsed == [(None,) * len(EVENT_FIELDS)] * len(payloads)


def test_syntax_error_in_value_invalidates_entire_payload(spark):
    payloads = [
        '{"ride_id": "a", "status": {"ok", "fare": 1}',
        '{"ride_id": "a", "status": "\\q}',
    ]
    assert _parse_field_values(spark, payloads, "ride_id") == [None, None]
    assert _parse_field_values(
        spark, ['{"ride_id": "a", "fare": NaN, "rating": "5"}'], "ride_id"
    ) == ["a"]


def test_keys_are_case_sensitive_and_top_level_only(spark):
    payloads = [
        '{"Status": "x"}',
        '{"car": {"status": "x"}}',
        ' {\n"status" : " x "}\n',
    ]
    assert _parse_field_values(spark, payloads, "status") == [None, None, " x "]


def test_nested_key_does_not_affect_top_level_field_type(spark):
    payload = '{"ride_id":"a","status":"b","timestamp":"20260105","gps":{"timestamp":1767225600}}'
    assert _parse_field_values(spark, [payload], "event_time") == [None]
    assert _parse_field_values(
        spark, ['{"fare":"NaN","quote":{"fare":12}}'], "fare"
    ) == [None]
    assert math.isnan(
        *_parse_field_values(spark, ['{"quote":{"fare":"12"},"fare":NaN}'], "fare")
    )
    assert collect_tuples(
        get_rejected_messages(_create_bronze_df(spark, [payload])), "reason"
    ) == [("no_event_time",)]


def test_destination_is_read_under_either_key(spark):
    payloads = [
        '{"destination_lat": 1}',
        '{"destination_lat": 1, "dest_lat": 2}',
        '{"destination_lat": 1, "dest_lat": "2"}',
    ]
    assert _parse_field_values(spark, payloads, "dest_lat") == [1.0, 2.0, 1.0]
    assert _parse_field_values(spark, payloads, "dest_lat", read_keys={}) == [
        None,
        2.0,
        None,
    ]


def test_parser_accepts_custom_schema(spark):
    schema = StructType().add("seat count", "integer")
    assert _parse_field_values(
        spark, ['{"seat count": 4}'], "seat count", schema=schema
    ) == [4]


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    plan = get_executed_plan(queries.required_filter(spark, awkward_dir))
    assert plan.count("from_json(StructField") == plan.count("from_json(MapType") == 1


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        " \r\n\t": "empty",
        " ": "not_an_object",
        '[{"ride_id": "a"}]': "not_an_object",
        '{"fare": NaN}': "no_ride_id",
        '{"ride_id": "", "fare": "3"}': "no_status",
        '{"ride_id": "a", "status": "?", "timestamp": "soon"}': "no_event_time",
    }
    bronze_df = _create_bronze_df(
        spark, [*expected_reasons, to_payload(make_event("", "", "2026-01-01"))]
    )
    assert (
        dict(collect_tuples(get_rejected_messages(bronze_df), "payload", "reason"))
        == expected_reasons
    )


def test_schema_drift_reports_json_type_of_each_value(spark):
    payload = (
        '{"a": NaN, "b": "1", "c": 1e999, "d": {"x": []}, "e": [], "": null, "b": "2"}'
    )
    drift_rows = collect_tuples(
        schema_drift(_create_bronze_df(spark, [payload])),
        "json_key",
        "json_type",
        "message_count",
    )
    assert sorted(drift_rows) == [
        ("", "null", 1),
        ("a", "number", 1),
        ("b", "string", 1),
        ("c", "number", 1),
        ("d", "object", 1),
        ("e", "array", 1),
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    raw_message = make_message(0, "2026-01-01", None) | {"msg_value": b"ok\xff"}
    assert collect_tuples(
        decode_messages(make_df(spark, [raw_message], MESSAGE_SCHEMA)), "payload"
    ) == [("ok�",)]


def test_published_events_round_trip_unchanged(spark, sample_dir, tmp_path):
    edge_case_events = [
        make_event(
            '"\\\n\x00\U0001f695',
            " ",
            "1969-12-31T23:59:59.000001",
            fare=5e-324,
            rating=1e308,
        ),
        make_event(None, None, None),
    ]
    events_df = (
        Dataset(spark, sample_dir)
        .outbox()
        .drop("outbox_id")
        .union(make_df(spark, edge_case_events))
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_events(events_df, topic)
    assert_same_rows(parse_payloads(decode_messages(topic.read())), events_df)
    assert topic.read().filter("msg_key is not null").isEmpty()


def test_published_messages_include_all_json_keys(spark, sample_dir):
    messages = queries.event_publish(spark, sample_dir).collect()
    assert len(messages) == Dataset(spark, sample_dir).outbox().count()
    for row in messages:
        document = json.loads(row.payload)
        assert list(document) == list(WIRE_KEYS) == row.json_keys.split(",")
        assert tuple(document.values()) == row[3:]
        assert row.wire_time is None or len(row.wire_time) == len(
            "2026-01-05T08:03:09.120000"
        )
        assert row.topic == "ride-events"


def test_republishing_keeps_offsets_contiguous(spark, awkward_dir, tmp_path):
    outbox_df = Dataset(spark, awkward_dir).outbox()
    topic = FolderTopic(spark, str(tmp_path / "t"))
    publish_events(outbox_df, topic)
    publish_events(outbox_df.repartition(5), topic)
    assert topic.read().select(*MESSAGE_KEY).distinct().count() == 2 * outbox_df.count()
    assert offset_gaps(topic.read()).isEmpty()


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092", options={"maxOffsetsPerTrigger": "9"}
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ride-events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }
    assert topic.write_options()["topic"] == "ride-events"


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    kafka_df = spark.range(1).select(inline(array(from_json(lit("{}"), kafka_schema))))
    assert from_kafka(kafka_df).schema == MESSAGE_SCHEMA
