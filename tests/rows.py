"""Helpers for building small test tables and inspecting query results."""

import datetime as dt
import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.functions.wire import WIRE_KEYS
from kerbside.schemas import EVENT_FIELDS, EVENT_SCHEMA
from kerbside.sources.dataset import TABLE_SCHEMAS


def at(timestamp: str | dt.datetime | None) -> dt.datetime | None:
    """Parse an ISO string as a UTC datetime. Return other values unchanged."""
    if isinstance(timestamp, str):
        return dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.timezone.utc)
    return timestamp


def make_event(ride_id, status, event_time, **fields) -> dict:
    """Build an event, defaulting unspecified fields to null."""
    base_fields = {"ride_id": ride_id, "status": status, "event_time": at(event_time)}
    return dict.fromkeys(EVENT_FIELDS) | base_fields | fields


def to_payload(event: dict) -> str:
    """Serialise an event to the producer's JSON wire format."""
    document = {key: event[field] for key, field in WIRE_KEYS.items()}
    event_time = event["event_time"]
    return json.dumps(
        document
        | {"timestamp": event_time and event_time.replace(tzinfo=None).isoformat()}
    )


def make_message(offset, msg_time, content, partition=0, topic="ride-events") -> dict:
    """Build a row for the topic or bronze schema. ``content`` is an event, a string or None."""
    payload = to_payload(content) if isinstance(content, dict) else content
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at(msg_time),
        "msg_time_type": 0,
        "payload": payload,
        "msg_value": None if payload is None else payload.encode(),
    }


def make_arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from row dicts and a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=EVENT_SCHEMA) -> DataFrame:
    """Build a DataFrame from row dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_file(directory: Path, rows, schema) -> None:
    """Atomically write rows to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), directory / f".{name}")
    (directory / f".{name}").rename(directory / name)


def write_dataset(data_dir: Path, files: int = 1, **tables) -> str:
    """Write each table round-robin across ``files`` files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for file_index in range(files):
            add_file(
                data_dir / f"{name}.parquet",
                tables.get(name, [])[file_index::files],
                schema,
            )
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the relative paths of a date-partitioned table's data files."""
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).glob("year=*/*/*/part-*")
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan")[0]
