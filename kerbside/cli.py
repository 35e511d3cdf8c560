"""Command-line interface with one subcommand per job. All locations are passed as arguments."""

import argparse
import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside import registry
from kerbside.lakehouse import Lakehouse
from kerbside.operators.overlap import column_overlaps
from kerbside.operators.profiling import profile
from kerbside.plans.analytics import activity
from kerbside.plans.gold import incremental, refresh
from kerbside.plans.layers import publish, silver
from kerbside.plans.maintenance import changes, compaction, erasure, repairs, salvage
from kerbside.plans.quality import catalog, checks, drift, ingestion
from kerbside.schemas import TOPIC_NAME
from kerbside.session import build_session
from kerbside.sources.dated import (
    DatePartitionedTable,
    bronze_table,
    quarantine_table,
    silver_table,
)
from kerbside.sources.frames import BATCH_LIMITS, FILE_FORMATS
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import cached
from kerbside.sources.topic import Topic, open_topic
from kerbside.streaming import ingest, rides
from kerbside.streaming.runner import StreamConfig

EXIT_CHECK_FAILED = 1

_MAX_DISPLAY_ROWS = 100

_LOCATIONS = {
    "topic": "kafka://host:port, or a folder standing in for the topic",
    "root": "folder under which all layers and checkpoints lie",
    "bronze": "the bronze table",
    "silver": "the silver table",
    "gold": "folder of the gold tables",
    "catalog": "folder of the catalog entries",
    "checkpoint": "folder in which the stream saves its progress",
    "input": "table to read",
    "table": "table to write to, or to show",
    "data": "folder of exported tables, each named <table>.parquet",
}
_OPTIONS = {
    "topic-name": {"default": TOPIC_NAME, "help": "name of the topic"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running at this pace, such as '30 seconds'",
    },
    "option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "connector option, such as maxBytesPerTrigger=64g; may be repeated",
    },
    "lateness": {
        "metavar": "INTERVAL",
        "help": "forget events this far behind the newest",
    },
    "input-format": {
        "default": "parquet",
        "help": "any format that the session can read",
    },
    "output": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "dates": {
        "nargs": 2,
        "type": dt.date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "read only this range of dates",
    },
    "score-from": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "first predicted date",
    },
    "new-only": {
        "action": "store_true",
        "help": "add new events, but correct no stored one",
    },
    "summaries": {
        "help": "folder in which the daily rate and driver dimension are kept current"
    },
    "database": {
        "help": "also name the tables in this database of the session's catalog"
    },
    "into": {"help": "write to this empty location and leave the table as it is"},
    "key": {"nargs": "+", "required": True, "help": "key columns of the table"},
}


class JobContext:
    """A command's Spark session and parsed arguments, with accessors for its resources."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def options(self) -> dict[str, str]:
        """The connector options parsed from ``--option KEY=VALUE``."""
        return dict(option.split("=", 1) for option in self.args.option or ())

    @property
    def batch_limits(self) -> dict[str, str]:
        """The file source micro-batch limits, for streams that don't read from the topic."""
        return {
            key: value for key, value in self.options.items() if key in BATCH_LIMITS
        }

    @property
    def topic(self) -> Topic:
        """The Kafka or file-backed topic."""
        return open_topic(
            self.spark, self.args.topic, self.args.topic_name, self.options
        )

    @property
    def bronze(self) -> DatePartitionedTable:
        """The bronze table, which may not exist yet."""
        return bronze_table(self.spark, self.args.bronze, self.args.format)

    @property
    def silver(self) -> DatePartitionedTable:
        """The silver table, which may not exist yet."""
        return silver_table(self.spark, self.args.silver, self.args.format)

    @property
    def lakehouse(self) -> Lakehouse:
        """The lakehouse at ``--root``."""
        return Lakehouse(self.spark, self.args.root, self.args.format)

    @property
    def run(self) -> StreamConfig:
        """The stream's checkpoint location and trigger interval."""
        return StreamConfig(self.args.checkpoint, self.args.every)

    def input(self) -> DataFrame:
        """Read the input table."""
        return self.spark.read.format(self.args.input_format).load(self.args.input)

    def gold(self) -> dict[str, DataFrame]:
        """Read the six gold tables, raising ``FileNotFoundError`` if any is missing."""
        gold_tables = refresh.read_gold(self.spark, self.args.gold, self.args.format)
        missing = sorted(checks.GOLD_CHECKS.keys() - gold_tables.keys())
        if missing:
            raise FileNotFoundError(
                f"{self.args.gold} lacks the tables {', '.join(missing)}"
            )
        return gold_tables

    def rows_of(
        self, table: DatePartitionedTable, all_dates: bool = False
    ) -> DataFrame:
        """Read the selected dates. Raise on a missing path so a typo isn't read as empty."""
        if not table.location.exists():
            raise FileNotFoundError(f"There is no table at {table.path}")
        date_range = getattr(self.args, "dates", None)
        return (
            table.read_range(*date_range)
            if date_range and not all_dates
            else table.read()
        )

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to ``--output`` if set, otherwise show it."""
        if getattr(self.args, "output", None):
            df.write.format(self.args.format).save(self.args.output)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=60)

    def judge(self, results_df: DataFrame, failure_condition: str) -> int:
        """Output the check results and return a non-zero exit code if any check failed."""
        with cached(results_df):
            self.deliver(results_df)
            return (
                0
                if results_df.filter(failure_condition).isEmpty()
                else EXIT_CHECK_FAILED
            )


_parser = argparse.ArgumentParser(
    "kerbside", description="A lakehouse for ride-hailing events."
)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _command(
    name: str, arg_names: str, choices: Mapping[str, Callable] | None = None
) -> Callable:
    """Register a function as a subcommand with arguments from ``_LOCATIONS`` and ``_OPTIONS``."""

    def register(handler: Callable[[JobContext], int | None]) -> Callable:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(action=handler)
        if choices:
            parser.add_argument(
                "name", choices=sorted(choices), metavar="NAME", help="see below"
            )
            parser.formatter_class = argparse.RawDescriptionHelpFormatter
            parser.epilog = "\n".join(
                f"{choice}\n    {function.__doc__.splitlines()[0]}"
                for choice, function in sorted(choices.items())
            )
        for arg_name in arg_names.split():
            arg_spec = _OPTIONS.get(arg_name) or {
                "required": True,
                "help": _LOCATIONS[arg_name],
            }
            parser.add_argument(f"--{arg_name}", **arg_spec)
        parser.add_argument("--format", default="parquet", choices=FILE_FORMATS)
        return handler

    return register


@_command("publish", "input input-format topic topic-name option")
def _publish(job: JobContext) -> None:
    """Publish a table of events to the topic as JSON messages."""
    publish.publish_events(job.input(), job.topic)


@_command("bronze", "topic topic-name bronze checkpoint every option")
def _bronze(job: JobContext) -> None:
    """Stream the topic into bronze."""
    ingest.start_bronze(
        job.topic.read_stream(), job.bronze, job.run
    ).query.awaitTermination()


@_command("silver", "bronze silver checkpoint every option")
def _silver(job: JobContext) -> None:
    """Stream bronze into silver."""
    bronze_df = job.bronze.read_stream(job.options)
    ingest.start_silver(bronze_df, job.silver, job.run).query.awaitTermination()


@_command("feed", "bronze silver checkpoint lateness every option")
def _feed(job: JobContext) -> None:
    """Stream bronze into an append-only silver table, deduplicating via the state store."""
    df = job.bronze.read_stream(job.options)
    ingest.start_event_feed(
        df, job.silver, job.run, job.args.lateness
    ).query.awaitTermination()


@_command("ingest", "topic topic-name root every option")
def _ingest(job: JobContext) -> None:
    """Run the bronze and silver streams under one lakehouse root."""
    if job.args.every:
        job.lakehouse.start_bronze(job.topic.read_stream(), job.args.every)
        job.lakehouse.start_silver(job.args.every, job.batch_limits)
        job.spark.streams.awaitAnyTermination()
    else:
        job.lakehouse.ingest(job.topic.read_stream(), job.batch_limits)


@_command("run", "topic topic-name root option")
def _run(job: JobContext) -> None:
    """Ingest all available messages, rebuild gold and report the data quality results."""
    job.lakehouse.ingest(job.topic.read_stream(), job.batch_limits)
    _, results_df = job.lakehouse.refresh()
    job.deliver(results_df)


@_command("gold", "silver gold summaries database")
def _gold(job: JobContext) -> None:
    """Rebuild the six gold tables from silver."""
    gold_tables = refresh.refresh_gold(
        job.rows_of(job.silver), job.args.gold, job.args.format
    )
    if job.args.summaries:
        incremental.rebuild_summaries(job.args.summaries, job.silver.read())
    if job.args.database:
        refresh.register_gold(
            job.spark, job.args.gold, job.args.database, job.args.format
        )
    job.deliver(refresh.compute_coverage(gold_tables))


@_command("check", "gold output")
def _check(job: JobContext) -> int:
    """Run the gold data quality checks; exit with 1 if any fails."""
    return job.judge(checks.run_checks(job.gold()), "not passed")


@_command("rules", "silver input input-format dates output")
def _rules(job: JobContext) -> int:
    """Validate silver against a table of rules; exit with 1 if any rule fails or is invalid."""
    results_df = checks.run_rule_table(job.rows_of(job.silver), job.input())
    return job.judge(results_df, "outcome <> 'pass'")


@_command("catalog", "silver gold catalog")
def _catalog(job: JobContext) -> None:
    """Profile silver, list the gold tables and write a catalog entry for each table."""
    events_df = job.rows_of(job.silver)
    catalog.refresh_catalog(events_df, job.args.gold, job.args.catalog, job.args.format)


@_command("dictionary", "gold catalog output")
def _dictionary(job: JobContext) -> None:
    """Report the description, lineage and check status of each catalogued column."""
    job.deliver(
        catalog.data_dictionary(job.args.catalog, checks.run_checks(job.gold()))
    )


@_command("overlap", "silver gold output")
def _overlap(job: JobContext) -> None:
    """Find silver and gold string columns with overlapping values and report join coverage."""
    job.deliver(
        column_overlaps({catalog.SILVER_NAME: job.rows_of(job.silver)} | job.gold())
    )


@_command("drift", "bronze silver dates output")
def _drift(job: JobContext) -> int:
    """Check each ingestion date for numeric drift against all of silver; exit with 1 on alerts."""
    baseline_df = job.rows_of(job.silver, all_dates=True)
    return job.judge(drift.drift_alerts(job.rows_of(job.bronze), baseline_df), "alert")


@_command("profile", "input input-format output")
def _profile(job: JobContext) -> None:
    """Profile every column of the input table."""
    job.deliver(profile(job.input()))


@_command("audit", "bronze dates output", registry.AUDITS)
def _audit(job: JobContext) -> None:
    """Audit bronze for missing, late, duplicate or unexpected messages."""
    job.deliver(registry.AUDITS[job.args.name](job.rows_of(job.bronze)))


@_command("reconcile", "bronze silver output")
def _reconcile(job: JobContext) -> int:
    """Reconcile bronze with silver; exit with 1 if any event is missing from silver."""
    reconciliation_df = ingestion.reconcile_layers(
        job.rows_of(job.bronze), job.rows_of(job.silver)
    )
    return job.judge(reconciliation_df.orderBy("landed_date"), "missing_count > 0")


@_command("replay", "bronze silver")
def _replay(job: JobContext) -> None:
    """Rebuild silver in an empty location by replaying all of bronze."""
    silver.replay(job.rows_of(job.bronze), job.silver)


@_command("quarantine", "bronze table dates")
def _quarantine(job: JobContext) -> None:
    """Quarantine messages that fail silver validation, recording the rejection reason."""
    table = quarantine_table(job.spark, job.args.table, job.args.format)
    silver.quarantine(job.rows_of(job.bronze), table)


@_command("salvage", "table silver output")
def _salvage(job: JobContext) -> None:
    """Reparse quarantined messages leniently and insert the events missing from silver."""
    table = quarantine_table(job.spark, job.args.table, job.args.format)
    job.deliver(salvage.repair_quarantine(table, job.silver))


@_command("erase", "root input input-format output")
def _erase(job: JobContext) -> None:
    """Erase every passenger_id in the input table from all lakehouse layers."""
    if not job.lakehouse.silver.location.exists():
        raise FileNotFoundError(f"There is no silver table under {job.args.root}")
    job.deliver(erasure.erase_passengers(job.lakehouse, job.input()))


@_command("catch-up", "topic topic-name bronze option")
def _catch_up(job: JobContext) -> None:
    """Ingest the topic messages that are missing from bronze."""
    repairs.catch_up(job.bronze, job.topic.read())


@_command("import", "input input-format silver")
def _import(job: JobContext) -> None:
    """Import typed events into silver. The time column may be named event_time or timestamp."""
    repairs.load_history(
        job.silver, job.input().withColumnRenamed("timestamp", "event_time")
    )


@_command("merge", "bronze silver dates")
def _merge(job: JobContext) -> None:
    """Insert the bronze events that are missing from silver."""
    repairs.merge_bronze(job.silver, job.rows_of(job.bronze))


@_command("apply", "input input-format silver new-only summaries")
def _apply(job: JobContext) -> None:
    """Upsert a producer's new and corrected events into silver."""
    job.silver.recover()
    detect_changes = changes.new_events if job.args.new_only else changes.changed_events
    changes_df = detect_changes(job.silver.read(), job.input())
    if job.args.summaries:
        incremental.update_summaries(job.args.summaries, job.silver.read(), changes_df)
    repairs.apply_changes(job.silver, changes_df)
    job.deliver(changes_df.groupBy("change_kind").count())


@_command("backfill", "bronze silver dates")
def _backfill(job: JobContext) -> None:
    """Backfill missing destinations in silver from the bronze payloads."""
    repaired_df = repairs.backfill_destinations(job.silver, job.rows_of(job.bronze))
    job.deliver(repaired_df.selectExpr("count(*) as repaired"))


@_command("compact", "silver into")
def _compact(job: JobContext) -> None:
    """Compact small files in silver and drop duplicate rows."""
    job.deliver(
        compaction.compact(job.silver, into=job.args.into).orderBy("stored_date")
    )


@_command(
    "watch-topic",
    "topic topic-name table checkpoint every option",
    registry.TOPIC_VIEWS,
)
def _watch_topic(job: JobContext) -> None:
    """Maintain a streaming table from the topic."""
    start_view = registry.TOPIC_VIEWS[job.args.name]
    start_view(
        job.topic.read_stream(), job.args.table, job.run
    ).query.awaitTermination()


@_command("watch-events", "silver table checkpoint every option", registry.EVENT_VIEWS)
def _watch_events(job: JobContext) -> None:
    """Maintain a streaming table from the events appended to silver."""
    start_view = registry.EVENT_VIEWS[job.args.name]
    start_view(
        job.silver.read_stream(job.options), job.args.table, job.run
    ).query.awaitTermination()


@_command("watch-drivers", "silver table checkpoint every option")
def _watch_drivers(job: JobContext) -> None:
    """Keep the driver dimension in sync with silver across appends, corrections and compaction."""
    stream = rides.start_driver_totals(job.silver, job.args.table, job.run, job.options)
    stream.query.awaitTermination()


@_command("show", "table key output")
def _show(job: JobContext) -> None:
    """Read the current snapshot of a streaming or incrementally maintained table."""
    job.deliver(KeyedTable.open(job.spark, job.args.table, job.args.key).read())


@_command("report", "silver dates output", registry.REPORTS)
def _report(job: JobContext) -> None:
    """Compute a report from silver."""
    job.deliver(registry.REPORTS[job.args.name](job.rows_of(job.silver)))


@_command("active-counts", "silver table dates output")
def _active_counts(job: JobContext) -> None:
    """Upsert daily sketches from silver and estimate active counts over all stored dates."""
    sketches_df = activity.upsert_daily_sketches(
        job.rows_of(job.silver), job.args.table
    )
    job.deliver(activity.active_counts(sketches_df).orderBy("grain", "period_start"))


@_command("predict", "silver score-from dates output", registry.PREDICTIONS)
def _predict(job: JobContext) -> None:
    """Train on silver events before a cutoff date and predict from that date onwards."""
    cutoff = dt.datetime.combine(job.args.score_from, dt.time(), dt.timezone.utc)
    job.deliver(registry.PREDICTIONS[job.args.name](job.rows_of(job.silver), cutoff))


@_command("query", "data output", registry.discover_queries())
def _query(job: JobContext) -> None:
    """Run any job end to end on a directory of exported tables, using temporary storage."""
    job.deliver(registry.discover_queries()[job.args.name](job.spark, job.args.data))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is given."""
    args = _parser.parse_args(argv)
    session = spark or build_session("kerbside")
    try:
        return args.action(JobContext(session, args)) or 0
    except (FileExistsError, FileNotFoundError) as error:
        _parser.error(str(error))
    finally:
        if spark is None:
            session.stop()
