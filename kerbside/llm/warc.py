"""Write pages to WARC archives, read archives, and assemble their records into captures.

Each fetch produces a request, a response (or a revisit, if the payload is already archived) and a
metadata record. These reference each other through ``WARC-Concurrent-To`` and need not be adjacent
or even in the same file, so they are assembled with a join.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    length,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.names import column
from kerbside.llm.frames import LOW_DISK_USAGE_CONF, store, text_or_empty
from kerbside.llm.warc_format import (
    EMPTY_GZIP_MEMBER,
    format_record,
    parse_records,
    sha1_base32,
)
from kerbside.operators.joins import lookup_join
from kerbside.session import preferring
from kerbside.sources.files import Location

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_CAPTURE_TYPES = ["response", "revisit", "resource"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_TARGET_PATTERN = re.compile(r"(?:.*?://([^/?#]*)/?([^#]*))?")
_END_OF_HEADERS_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BYTES_PER_BATCH = 8 * 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = 0,
    compression_level: int = 3,
) -> None:
    """Write each row as a request, a response or revisit, and JSON metadata with its key and URL.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``revisit_bytes`` are deduplicated: the row with the minimum key (nulls last) is written as the
    response and the rest as revisits. Record IDs are derived from the row, so they are stable
    across reruns and shared by identical rows. A null URL is archived as ``about:blank``. Other
    columns are ignored.

    ``output_dir`` must not exist. Each task writes one ``.warc.gz`` file at ``compression_level``.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = struct(
        column(key_col).isNull().alias("last"),
        column(key_col).alias("key"),
        text_or_empty(url_col).alias("url"),
        to_json(struct(column(key_col), column(url_col))).alias("metadata"),
    )
    payload = text_or_empty(html_col).cast("binary")
    hashed_df = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals_df = store(
        hashed_df.where(length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _strip_final_zero_byte(
                    _format_capture_records(row, date, compression_level)
                )
                for row in batch.to_pylist()
            ]
            yield pa.record_batch([pa.array(lines, pa.binary())], ["line"])

    original = when(col("original") != col("page"), col("original"))
    captures_df = lookup_join(hashed_df, originals_df, ["content"], "left").select(
        "payload",
        "page.url",
        "page.metadata",
        concat("content", "page.metadata").alias("name"),
        original["url"].alias("original_url"),
        concat("content", original["metadata"]).alias("original_name"),
    )
    # The text writer passes bytes through, and its commit protocol makes task retries safe.
    lines_df = captures_df.mapInArrow(serialize, "line binary")
    with preferring(pages.sparkSession, LOW_DISK_USAGE_CONF):
        lines_df.select(col("line").cast("string")).write.text(
            output_dir, "none", lineSep="\0"
        )
    output_location = Location(pages.sparkSession, output_dir)
    for name in output_location.find("part-*.txt"):
        (output_location / name).move_to(
            output_location / f"{name.removesuffix('.txt')}.warc.gz"
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives from a file, directory or glob, with one row per record.

    ``payload`` is the raw HTTP body, or the whole block for non-HTTP records. Its size and digest
    are computed, except for revisits, which have no payload or size and use their declared digest.
    Each task holds one compressed archive in memory at a time. A corrupt archive fails the job with
    an error that includes its path.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            try:
                yield from _to_record_batches(
                    _row(*record) for record in parse_records(content.as_py())
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Damaged archive {name}: {error}") from error

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """Return one nested row per response, revisit or resource record.

    ``capture`` is the record itself. ``requests`` and ``metadata`` list the distinct records linked
    to it by ``WARC-Concurrent-To`` in either direction, and ``original`` is the record a revisit
    refers to. Missing records give empty arrays or nulls, and records that belong to no capture are
    dropped. If ``payloads`` is false, captures keep only the payload size and digest, which greatly
    reduces shuffle volume.
    """
    is_capture = col("record_type").isin(_CAPTURE_TYPES)
    if not payloads:
        records = records.withColumn("payload", when(~is_capture, col("payload")))
    records = store(records)
    record = struct(*records.columns)
    concurrent_id = explode("concurrent_to")
    captures_df = records.where(is_capture)
    capture_id = col("record_id").alias("capture_id")
    related_df = records.where(col("record_type").isin("request", "metadata"))

    inbound_refs_df = related_df.select(
        concurrent_id.alias("capture_id"), record.alias("record")
    )
    outbound_refs_df = captures_df.select(capture_id, concurrent_id.alias("id")).join(
        related_df.select(
            col("record_id").alias("id"), record.alias("record")
        ).distinct(),
        "id",
    )

    def collect_records(record_type: str) -> Column:
        return collect_set(
            when(col("record.record_type") == record_type, col("record"))
        )

    grouped_refs_df = (
        inbound_refs_df.unionByName(outbound_refs_df.drop("id"))
        .groupBy("capture_id")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    original_ids_df = captures_df.select(col("refers_to").alias("record_id")).distinct()
    originals_df = (
        captures_df.join(original_ids_df, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(record).alias("original"))
    )
    # Fall back to the capture's own ID to avoid partition skew from null join keys.
    join_key = coalesce("refers_to", "record_id").alias("refers_to")
    assembled_df = captures_df.select(capture_id, join_key, record.alias("capture"))
    assembled_df = lookup_join(
        lookup_join(assembled_df, grouped_refs_df, ["capture_id"], "left"),
        originals_df,
        ["refers_to"],
        "left",
    )
    record_arrays = [
        coalesce(sort_array(name), array()).alias(name)
        for name in grouped_refs_df.columns[1:]
    ]
    original = when(isnotnull("capture.refers_to"), col("original"))
    return assembled_df.select("capture", *record_arrays, original.alias("original"))


def _format_capture_records(row: dict, date: str, compression_level: int) -> bytes:
    name = row["name"]
    payload = row["payload"]
    uri = _encode_uri(row["url"])
    capture_id = _record_id(name)

    def build_record(
        record_type: str, content_type: str, block: bytes, extra_fields: dict
    ) -> bytes:
        record_id = (
            capture_id
            if record_type in _CAPTURE_TYPES
            else _record_id(record_type + name)
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields |= {"WARC-Target-URI": uri, "Content-Type": content_type}
        return format_record(fields | extra_fields, block, compression_level)

    host, target = _HOST_AND_TARGET_PATTERN.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(payload)
    capture_type = "revisit"
    capture_fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if row["original_name"] is None:
        capture_type = "response"
        response = response + payload
    else:
        capture_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(row["original_name"]),
            "WARC-Refers-To-Target-URI": _encode_uri(row["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    concurrent_fields = {"WARC-Concurrent-To": capture_id}
    metadata = row["metadata"].encode()
    return (
        build_record(
            "request", "application/http; msgtype=request", request, concurrent_fields
        )
        + build_record(
            capture_type, "application/http; msgtype=response", response, capture_fields
        )
        + build_record("metadata", "application/json", metadata, concurrent_fields)
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, _URI_SAFE_CHARS) or "about:blank"


def _strip_final_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte, which the text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    non-zero, an empty member is appended first.
    """
    return (members if members[-1] == 0 else members + EMPTY_GZIP_MEMBER)[:-1]


def _row(fields: dict[str, list[str]], block: bytes) -> dict:
    first_values = {name: values[0] for name, values in fields.items()}
    row = {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
    }
    if first_values.get("content-type", "").startswith("application/http"):
        separator = _END_OF_HEADERS_PATTERN.search(block)
        row["http_headers"], block = (
            block[: separator.start()].decode("latin-1"),
            block[separator.end() :],
        )
    if row["record_type"] == "revisit":
        declared_digest = first_values.get("warc-payload-digest", "").removeprefix(
            "sha1:"
        )
        return row | {"payload_digest": declared_digest or None}
    payload_metadata = {
        "payload_bytes": len(block),
        "payload_digest": sha1_base32(block),
    }
    return row | payload_metadata | {"payload": block}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of a few megabytes, estimating each row as its payload plus 1 KiB."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        if (
            batch_bytes := batch_bytes + 1024 + row.get("payload_bytes", 0)
        ) > _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
