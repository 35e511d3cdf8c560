"""Queries that run each maintenance job on a stored copy of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kerbside.functions.clock import partition_date_in
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.plans.layers.silver import quarantine
from kerbside.plans.maintenance import repairs, salvage
from kerbside.plans.maintenance.changes import UNCHANGED
from kerbside.schemas import EVENT_KEY
from kerbside.sources.dataset import Dataset
from kerbside.sources.dated import (
    DatePartitionedTable,
    bronze_table,
    collect_distinct_dates,
    quarantine_table,
)
from kerbside.sources.scratch import scratch_folder


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest missing topic messages and return bronze with the new rows flagged ``added``."""
    dataset = Dataset(spark, data_dir)
    bronze = bronze_table(spark, scratch_folder(spark, "bronze"))
    bronze.append(dataset.payloads())
    added = repairs.catch_up(bronze, dataset.messages())
    return _annotate_rows(bronze, added.withColumn("added", lit(True)), "added", False)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing events from bronze and return silver with the new rows flagged ``inserted``."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.as_silver(distinct=True)
    inserted = repairs.merge_bronze(silver, dataset.payloads())
    return _annotate_rows(
        silver, inserted.withColumn("inserted", lit(True)), "inserted", False
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected outbox events and return silver with each row's ``change_kind``."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.as_silver(distinct=True)
    changes = repairs.upsert_outbox(silver, dataset.outbox())
    return _annotate_rows(silver, changes, "change_kind", UNCHANGED)


def destination_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing destinations from bronze and return the affected events, repaired or not."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.as_silver(distinct=True)
    repaired = repairs.backfill_destinations(silver, dataset.payloads())
    return (
        _annotate_rows(
            silver, repaired.withColumn("repaired", lit(True)), "repaired", False
        )
        .filter(col("repaired") | repairs.is_destination_missing())
        .select(*EVENT_KEY, *repairs.DESTINATION_FIELDS, "repaired")
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse rejected bronze messages leniently, merge them into silver, and report each outcome."""
    dataset = Dataset(spark, data_dir)
    silver = dataset.as_silver(distinct=True)
    repairs.merge_bronze(silver, dataset.payloads())
    rejected = quarantine_table(spark, scratch_folder(spark, "quarantine"))
    quarantine(dataset.payloads(), rejected)
    return salvage.repair_quarantine(rejected, silver)


def _annotate_rows(
    table: DatePartitionedTable,
    annotations: DataFrame,
    column_name: str,
    default: object,
) -> DataFrame:
    """Return the full table with a column from ``annotations``, joining only rows that may match."""
    df = table.read()
    in_annotated_partition = partition_date_in(
        collect_distinct_dates(annotations, table.time_column)
    )
    candidates, unmatched = split_by_bloom_filter(
        df.filter(in_annotated_partition), annotations, table.key
    )
    joined = candidates.join(
        annotations.select(*table.key, column_name), list(table.key), "left"
    )
    combined = (
        df.filter(~in_annotated_partition)
        .union(unmatched)
        .unionByName(joined, allowMissingColumns=True)
    )
    return combined.withColumn(column_name, coalesce(column_name, lit(default)))
