"""Incremental updates to two gold tables between full refreshes.

``changes`` are events to insert into ``history`` or update by event key. Only the affected date
partitions are read from the history, and they are recomputed rather than adjusted by a delta. This
makes batches idempotent, keeps distinct counts exact, and prevents a corrected NaN from persisting
in the aggregates.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from kerbside.functions.clock import partition_date_in
from kerbside.plans.gold import tables
from kerbside.plans.maintenance.changes import merge_changes
from kerbside.schemas import DATE_PARTS, EVENT_SCHEMA
from kerbside.sources.dated import collect_distinct_dates
from kerbside.sources.frames import create_empty_df
from kerbside.sources.keyed import KeyedTable
from kerbside.sources.scratch import materialize

_DRIVER_DAY_KEY = ["driver_id", *DATE_PARTS]


class DailyCancellationRateTable:
    """The daily cancellation rate table, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = tables.daily_cancellation_rate(
            create_empty_df(spark, EVENT_SCHEMA)
        ).schema
        self.table = KeyedTable(
            spark, f"{root}/daily_cancellation_rate", schema, DATE_PARTS
        )

    def rebuild(self, history: DataFrame) -> None:
        """Recompute the table for all dates."""
        self.table.replace(
            self.table.next_version(), tables.daily_cancellation_rate(history)
        )

    def update(self, history: DataFrame, changes: DataFrame) -> list[dt.date]:
        """Upsert the rows for the affected dates and return those dates."""
        dates, events = _get_changed_partitions(history, changes)
        if dates:
            self.table.merge(
                self.table.next_version(), tables.daily_cancellation_rate(events)
            )
        return dates


class DriverSummaryTable:
    """The driver dimension and its underlying daily subtotals, stored in ``root/name``.

    Both tables are versioned together. The dimension is written last and determines the current
    version, so subtotals left by an interrupted run are overwritten by the next run.
    """

    event_schema = EVENT_SCHEMA

    def __init__(self, spark: SparkSession, root: str, name: str = "driver_summary"):
        daily_subtotals = self._subtotals(create_empty_df(spark, self.event_schema))
        schema = self._totals(daily_subtotals).schema
        self.table = KeyedTable(spark, f"{root}/{name}", schema, ["driver_id"])
        self.days = KeyedTable(
            spark, f"{root}/{name}/days", daily_subtotals.schema, _DRIVER_DAY_KEY
        )

    def rebuild(self, history: DataFrame) -> None:
        """Recompute the subtotals and the dimension for all drivers."""
        version = self.table.next_version()
        self.days.replace(version, self._subtotals(history))
        self.table.replace(version, self._totals(self.days.read()))

    def update(self, history: DataFrame, changes: DataFrame) -> None:
        """Upsert drivers whose subtotals changed and delete those with no remaining rides."""
        self.recompute(*_get_changed_partitions(history, changes))

    def recompute(self, dates: list[dt.date], events: DataFrame) -> None:
        """Recompute ``dates`` from ``events``, which must contain all events for those dates."""
        if not dates:
            return
        version = self.table.next_version()
        stored_subtotals = self.days.read(
            before=version, within=partition_date_in(dates)
        )
        changed_subtotals = materialize(
            _diff_subtotals(self._subtotals(events), stored_subtotals)
        )
        self.days.merge(version, changed_subtotals, deleted=col("fare_count").isNull())

        affected_drivers = changed_subtotals.select("driver_id").distinct()
        driver_subtotals = self.days.read().join(
            affected_drivers, "driver_id", "left_semi"
        )
        updates = affected_drivers.join(
            self._totals(driver_subtotals), "driver_id", "left"
        )
        self.table.merge(version, updates, deleted=col("ride_count").isNull())

    def _subtotals(self, events: DataFrame) -> DataFrame:
        return tables.aggregate_driver_days(tables.completed_rides(events))

    def _totals(self, daily_subtotals: DataFrame) -> DataFrame:
        return tables.driver_summary_from_days(daily_subtotals)


def rebuild_summaries(root: str, history: DataFrame) -> None:
    """Fully rebuild both tables, which also picks up events added by streaming jobs."""
    for table_cls in (DailyCancellationRateTable, DriverSummaryTable):
        table_cls(history.sparkSession, root).rebuild(history)


def update_summaries(root: str, history: DataFrame, changes: DataFrame) -> None:
    """Apply changes to both tables, building them on first use.

    Call this before writing the changes to the history, so that if the run fails between the two
    steps, the next run still detects them.
    """
    for table_cls in (DailyCancellationRateTable, DriverSummaryTable):
        summary = table_cls(history.sparkSession, root)
        if summary.table.next_version() == 0:
            summary.rebuild(history)
        summary.update(history, changes)


def _get_changed_partitions(
    history: DataFrame, changes: DataFrame
) -> tuple[list[dt.date], DataFrame]:
    """Return the affected dates and all their events with the changes applied."""
    dates = collect_distinct_dates(changes, "event_time")
    return dates, merge_changes(history.filter(partition_date_in(dates)), changes)


def _diff_subtotals(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return subtotals that differ from the stored ones, with null metrics for deleted rows."""
    metrics = struct(*recomputed.drop(*_DRIVER_DAY_KEY).columns)
    joined = recomputed.join(
        stored.select(*_DRIVER_DAY_KEY, metrics.alias("stored")),
        _DRIVER_DAY_KEY,
        "full",
    )
    return joined.filter(~metrics.eqNullSafe(col("stored"))).drop("stored")
