"""Schemas, keys and status values for the ride data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


TOPIC_NAME = "ride-events"

# A ride moves through the active statuses in order and can reach a terminal status from any of them.
ACTIVE_STATUSES = ["requested", "accepted", "arrived", "in_progress"]
TERMINAL_STATUSES = ["completed", "cancelled"]
STATUSES = ACTIVE_STATUSES + TERMINAL_STATUSES

EVENT_SCHEMA = StructType(
    _struct_fields(
        ride_id=StringType(),
        status=StringType(),
        event_time=TimestampType(),
        driver_id=StringType(),
        passenger_id=StringType(),
        origin_lat=DoubleType(),
        origin_lon=DoubleType(),
        dest_lat=DoubleType(),
        dest_lon=DoubleType(),
        fare=DoubleType(),
        rating=DoubleType(),
    )
)
EVENT_FIELDS = EVENT_SCHEMA.fieldNames()
EVENT_KEY = ["ride_id", "event_time"]
ROUTE_FIELDS = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]

# An event missing an essential field cannot be stored. Producers must set all fields except rating.
ESSENTIAL_FIELDS = ["ride_id", "status", "event_time"]
REQUIRED_FIELDS = [name for name in EVENT_FIELDS if name != "rating"]

_ENVELOPE_STRUCT_FIELDS = _struct_fields(
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_time_type=IntegerType(),
)
ENVELOPE_FIELDS = [field.name for field in _ENVELOPE_STRUCT_FIELDS]
MESSAGE_SCHEMA = StructType(
    _ENVELOPE_STRUCT_FIELDS
    + _struct_fields(msg_key=BinaryType(), msg_value=BinaryType())
)
BRONZE_SCHEMA = StructType(
    _ENVELOPE_STRUCT_FIELDS + _struct_fields(payload=StringType())
)
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]

# Total ordering of messages, used to determine the first delivery of an event.
ARRIVAL_ORDER = ["msg_time", *MESSAGE_KEY]

# An event plus the arrival metadata of its source message.
EVENT_WITH_ARRIVAL_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + _struct_fields(arrival=StructType([BRONZE_SCHEMA[n] for n in ARRIVAL_ORDER]))
)

QUARANTINE_SCHEMA = StructType(
    [BRONZE_SCHEMA[name] for name in (*MESSAGE_KEY, "msg_time", "payload")]
    + _struct_fields(reason=StringType())
)

OUTBOX_SCHEMA = StructType(_struct_fields(outbox_id=LongType()) + EVENT_SCHEMA.fields)

RULE_SCHEMA = StructType(
    _struct_fields(
        rule_id=LongType(),
        column_name=StringType(),
        rule_kind=StringType(),
        min_value=DoubleType(),
        max_value=DoubleType(),
        allowed_values=ArrayType(StringType()),
    )
)

DATE_PART_SCHEMA = StructType(
    _struct_fields(year=IntegerType(), month=IntegerType(), day=IntegerType())
)
DATE_PARTS = DATE_PART_SCHEMA.fieldNames()
