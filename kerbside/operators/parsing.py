"""Parse JSON payloads into typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, isnotnull, isnull, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from kerbside.functions import wire
from kerbside.functions.names import sql_string_literal, quoted
from kerbside.schemas import EVENT_SCHEMA


def parse_payloads(
    df: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    schema: StructType = EVENT_SCHEMA,
    read_keys: Mapping[str, Sequence[str]] = wire.READ_KEYS,
) -> DataFrame:
    """Parse the ``payload`` column of a batch or streaming DataFrame against ``schema``.

    No rows are dropped. The output has the ``keep`` columns followed by the schema's fields, or only
    those in ``fields``. A missing or mistyped value nulls its own field, and a payload that isn't
    a single JSON object nulls them all. Unknown keys are ignored.
    """
    selected_fields = [schema[name] for name in fields or schema.fieldNames()]
    json_keys = {
        field.name: read_keys.get(field.name, (field.name,))
        for field in selected_fields
    }

    json_schema = StructType()
    field_exprs, ambiguity_checks = [], []
    for field in selected_fields:
        is_timestamp = isinstance(field.dataType, TimestampType)
        for key in json_keys[field.name]:
            json_schema.add(key, StringType() if is_timestamp else field.dataType)
            ambiguity_checks.append(_ambiguity_check_sql(key, field.dataType))
        candidates = ", ".join(
            _read(key, field.dataType) for key in json_keys[field.name]
        )
        field_exprs.append(f"coalesce({candidates}) as {quoted(field.name)}")
    record = expr(f"if(_is_whole, struct({', '.join(field_exprs)}), null)")
    parsed = _with_parsed_json(df, json_schema, ambiguity_checks).withColumn(
        "_record", record
    )

    # Catalyst inlines a projected expression into every filter on it, which would parse each
    # payload several times. A generator, even over one element, blocks this predicate pushdown.
    return parsed.selectExpr(*map(quoted, keep), "inline(array(_record))")


def _with_parsed_json(
    df: DataFrame, json_schema: StructType, ambiguity_checks: Sequence[str]
) -> DataFrame:
    """Add the parsed ``_json`` and ``_is_whole``, which flags a single well-formed JSON object.

    Spark tolerates mistyped values, as intended, but also some malformed syntax, and it doesn't
    report whether a value was quoted. The few corrupt or ambiguous payloads are therefore parsed
    a second time into ``_members``, which preserves their JSON types.
    """
    options = wire.READ_OPTIONS | {"columnNameOfCorruptRecord": "_trouble"}
    schema = StructType(list(json_schema)).add("_trouble", StringType())
    needs_reparse = expr(" or ".join(["_json._trouble is not null", *ambiguity_checks]))
    return (
        df.withColumn("_json", from_json("payload", schema, options))
        .withColumn("_members", when(needs_reparse, wire.members("payload")))
        .withColumn("_is_whole", isnull("_json._trouble") | isnotnull("_members"))
    )


def _ambiguity_check_sql(key: str, data_type: DataType) -> str:
    value = f"_json.{quoted(key)}"
    if isinstance(data_type, TimestampType):
        return wire.is_ambiguous_timestamp(value)
    return (
        wire.is_ambiguous_number(value)
        if isinstance(data_type, DoubleType)
        else "false"
    )


def _read(key: str, data_type: DataType) -> str:
    value = f"_json.{quoted(key)}"
    member = f"_members[{sql_string_literal(key)}]"
    if isinstance(data_type, TimestampType):
        return wire.parse_timestamp(member, value)
    if isinstance(data_type, DoubleType):
        return wire.parse_number(member, value)
    return value
