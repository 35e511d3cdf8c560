"""JSON serialization and parsing for events on the topic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, make_valid_utf8, struct, to_json

# Maps each JSON key to its event field, in serialization order.
WIRE_KEYS = {
    "ride_id": "ride_id",
    "status": "status",
    "driver_id": "driver_id",
    "passenger_id": "passenger_id",
    "origin_lat": "origin_lat",
    "origin_lon": "origin_lon",
    "destination_lat": "dest_lat",
    "destination_lon": "dest_lon",
    "timestamp": "event_time",
    "fare": "fare",
    "rating": "rating",
}

# JSON keys to read each field from, in priority order. Unlisted fields use their own name.
# Producers use both destination key variants, so reading only one would silently drop values.
READ_KEYS = {
    "event_time": ("timestamp",),
    "dest_lat": ("dest_lat", "destination_lat"),
    "dest_lon": ("dest_lon", "destination_lon"),
}

READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_DATETIME_PREFIX_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_COMMON_TIMESTAMP_PATTERN = rf"^{_DATETIME_PREFIX_PATTERN}:\d\d(?:\.\d+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"^({_DATETIME_PREFIX_PATTERN})(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# Years 1 to 9999 in epoch seconds. Timestamps outside this range have no valid partition date.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def encode(key_to_field: Mapping[str, str] = WIRE_KEYS) -> Column:
    """Serialize a row to UTF-8 JSON bytes with explicit nulls and microsecond UTC timestamps."""
    record = struct(*[col(field).alias(key) for key, field in key_to_field.items()])
    return to_json(record, _WRITE_OPTIONS).cast("binary")


def decode_text(col_name: str) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD so any reader can load them."""
    return make_valid_utf8(col(col_name).cast("string"))


def members(payload: Column | str) -> Column:
    """Parse a complete JSON object into a map of top-level keys to variants; null otherwise."""
    return from_json(payload, "map<string,variant>", READ_OPTIONS)


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is a single complete JSON object."""
    return members(payload).isNotNull()


def is_ambiguous_number(double_sql: str) -> str:
    """Build a SQL predicate for doubles that may have been JSON strings.

    Spark parses the quoted values ``"NaN"`` and ``"Infinity"`` as doubles.
    """
    return f"not abs({double_sql}) < double('inf')"


def is_ambiguous_timestamp(text_sql: str) -> str:
    """Build a SQL predicate for integer timestamps, which are epoch seconds only if unquoted."""
    return rf"{text_sql} rlike r'^-?\d+\z'"


def parse_number(variant_sql: str, double_sql: str) -> str:
    """Build SQL that returns the parsed double, or null if its ``members`` variant is a string."""
    return f"if({is_ambiguous_number(double_sql)} and {_is_quoted(variant_sql)}, null, {double_sql})"


def parse_timestamp(variant_sql: str, text_sql: str) -> str:
    """Build SQL that parses an ISO 8601 string (UTC if it has no offset) or integer epoch seconds.

    Spark's built-in cast is too lenient: it parses ``"2026"`` as a year and ``"12:30"`` as a time
    on the current date, which would make replays non-deterministic.
    """
    prefix, seconds, offset = (
        f"nullif(regexp_extract({text_sql}, r'{_ISO_TIMESTAMP_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    )
    seconds = f"replace(coalesce({seconds}, ':00'), ',', '.')"
    iso_timestamp = (
        f"try_cast({prefix} || {seconds} || coalesce({offset}, 'Z') as timestamp)"
    )
    epoch = f"try_cast({text_sql} as bigint)"
    in_range = f"between {_MIN_EPOCH_SECONDS} and {_MAX_EPOCH_SECONDS}"
    return f"""case
        when {text_sql} rlike r'{_COMMON_TIMESTAMP_PATTERN}' then try_cast({text_sql} || 'Z' as timestamp)
        when unix_seconds({iso_timestamp}) {in_range} then {iso_timestamp}
        when {epoch} {in_range} and not {_is_quoted(variant_sql)} then timestamp_seconds({epoch})
    end"""


def _is_quoted(variant_sql: str) -> str:
    return f"schema_of_variant({variant_sql}) = 'STRING'"
