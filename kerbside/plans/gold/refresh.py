"""Build, write and read the full gold layer."""

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from kerbside.functions.names import sql_string_literal, quoted
from kerbside.plans.gold import descriptions, tables
from kerbside.session import WRITE_SETTINGS, preferring, run_concurrently
from kerbside.sources.files import Location
from kerbside.sources.frames import DELTA, replace_table
from kerbside.sources.scratch import ScratchFolder

TableDefinitions = Mapping[str, Callable[[DataFrame], DataFrame]]

_BUILDS_DIR = "_builds"

_DEFINITIONS_FROM_SILVER = {
    "completed_rides": tables.completed_rides,
    "cancelled_rides": tables.cancelled_rides,
    "hourly_demand": tables.hourly_demand,
    "daily_cancellation_rate": tables.daily_cancellation_rate,
}
_DEFINITIONS_FROM_COMPLETED = {
    "driver_summary": tables.driver_summary,
    "driver_ratings": tables.driver_ratings,
}

# For each aggregate table, the column that counts the source rows aggregated into each row.
_COVERAGE_COLUMNS = {
    "driver_summary": "ride_count",
    "driver_ratings": "rating_count",
    "hourly_demand": "event_count",
    "daily_cancellation_rate": "event_count",
}


def define_gold(events: DataFrame) -> dict[str, DataFrame]:
    """Return the six gold tables by name as lazy DataFrames over silver, without writing them."""
    gold = {name: build(events) for name, build in _DEFINITIONS_FROM_SILVER.items()}
    return gold | {
        name: build(gold["completed_rides"])
        for name, build in _DEFINITIONS_FROM_COMPLETED.items()
    }


def get_source_tables(silver_name: str) -> dict[str, str]:
    """Map each gold table to its source table."""
    from_silver = dict.fromkeys(_DEFINITIONS_FROM_SILVER, silver_name)
    return from_silver | dict.fromkeys(_DEFINITIONS_FROM_COMPLETED, "completed_rides")


def refresh_gold(
    events: DataFrame,
    root: str,
    file_format: str = "parquet",
    definitions: TableDefinitions | None = None,
) -> dict[str, DataFrame]:
    """Replace the six tables under ``root``, register them as temp views, and return them by name.

    All six are staged before any is replaced, so a failed refresh leaves the existing tables intact.
    Replaced tables are retained under ``_builds`` for rollback or later expiry. Delta Lake has its
    own versioning, so Delta tables are written in place.

    ``definitions`` overrides the builders of the named tables; their sources stay the same.
    """
    spark = events.sparkSession
    root_dir = Location(events.sparkSession, root)
    if file_format == DELTA:
        gold = _build_tables(events, root_dir, file_format, definitions or {})
    else:
        staging = ScratchFolder(
            root_dir / _BUILDS_DIR, prefix=f"{datetime.now(UTC):%Y%m%dT%H%M%S}-"
        )
        try:
            staged_tables = _build_tables(
                events, staging.location / "new", file_format, definitions or {}
            )
        except Exception:
            staging.discard()
            raise
        _swap_tables(staged_tables, staging.location, root_dir)
        gold = {
            name: spark.read.load((root_dir / name).path, file_format, table.schema)
            for name, table in staged_tables.items()
        }
    for name, table in gold.items():
        table.createOrReplaceTempView(name)
    return gold


def register_gold(
    spark: SparkSession, root: str, database: str, file_format: str = "parquet"
) -> None:
    """Register the tables under ``root`` in the session catalog, with their descriptions.

    Any session that shares the catalog can then list and query them. They are views over the table
    directories, so they reflect each refresh, and dropping one deletes no data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, table in read_gold(spark, root, file_format).items():
        fs, path = (Location(spark, root) / name).resolve()
        columns = [
            quoted(c) + _comment_clause(descriptions.get_column_description(name, c))
            for c in table.columns
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} ({', '.join(columns)})"
            f"{_comment_clause(descriptions.TABLE_DESCRIPTIONS.get(name))}"
            f" AS SELECT * FROM {file_format}.{quoted(fs.makeQualified(path).toString())}"
        )


def read_gold(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read all tables stored under ``root``, keyed by directory name."""
    root_dir = Location(spark, root)
    names = [
        name for name in root_dir.find("[!_.]*") if not (root_dir / name).is_file()
    ]
    return {
        name: spark.read.format(file_format).load((root_dir / name).path)
        for name in names
    }


def create_gold_temp_views(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> list[str]:
    """Register the tables under ``root`` as temp views and return their names.

    For sessions without a shared catalog. Call again after a refresh, which replaces the files.
    """
    gold = read_gold(spark, root, file_format)
    for name, table in gold.items():
        table.createOrReplaceTempView(name)
    return list(gold)


def list_retained_versions(
    spark: SparkSession, root: str, table_name: str
) -> list[str]:
    """List the paths of a table's replaced versions and its staged but unpublished versions."""
    builds_dir = Location(spark, root) / _BUILDS_DIR
    return [
        (builds_dir / version_dir).path
        for version_dir in builds_dir.find(f"*/*/{table_name}")
    ]


def compute_coverage(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and the number of source rows it covers."""
    counts = [
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(_COVERAGE_COLUMNS.get(name, lit(1))), lit(0)).alias(
                "rows_covered"
            ),
        )
        for name, table in gold.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _build_tables(
    events: DataFrame,
    output_dir: Location,
    file_format: str,
    definitions: TableDefinitions,
) -> dict[str, DataFrame]:
    """Build and write the gold tables.

    The driver tables read the stored revenue fact table, which is much smaller than silver.
    """
    spark, written_tables = events.sparkSession, {}

    def write_table(
        name: str, build: Callable[[DataFrame], DataFrame], source: DataFrame
    ) -> None:
        df = definitions.get(name, build)(source)
        written_tables[name] = replace_table(df, (output_dir / name).path, file_format)
        if name == "completed_rides":
            write_tables(_DEFINITIONS_FROM_COMPLETED, written_tables[name])

    def write_tables(builders: TableDefinitions, source: DataFrame) -> None:
        run_concurrently(
            spark,
            [partial(write_table, *builder, source) for builder in builders.items()],
        )

    with preferring(spark, WRITE_SETTINGS):
        write_tables(_DEFINITIONS_FROM_SILVER, events)
    return dict(sorted(written_tables.items()))


def _swap_tables(
    names: Collection[str], staging_dir: Location, root_dir: Location
) -> None:
    """Archive each current table and move in its staged version. Roll back all moves on failure."""
    with ExitStack() as rollback:
        for name in names:
            moves = [(staging_dir / "new" / name, root_dir / name)]
            if (root_dir / name).exists():
                moves.insert(0, (root_dir / name, staging_dir / "replaced" / name))
            for source, target in moves:
                source.move_to(target)
                rollback.callback(target.move_to, source)
        rollback.pop_all()


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {sql_string_literal(text)}" if text else ""
