"""Data quality checks, profiles and audits that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import profiling
from kerbside.operators.checks import find_null_violations
from kerbside.operators.overlap import column_overlaps
from kerbside.plans.gold.refresh import define_gold, read_gold, refresh_gold
from kerbside.plans.layers.bronze import decode_messages
from kerbside.plans.quality import alerts, anomalies, catalog, checks, drift, ingestion
from kerbside.schemas import ARRIVAL_ORDER, REQUIRED_FIELDS
from kerbside.sources.dataset import Dataset
from kerbside.sources.dated import with_date_parts
from kerbside.sources.scratch import scratch_folder

RAW_TABLES = ["ride_messages", "ride_payloads", "ride_outbox"]


def gold_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen checks defined on the gold tables and return the result of each."""
    events = Dataset(spark, data_dir).events()
    return checks.run_checks(refresh_gold(events, scratch_folder(spark, "gold")))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null required field in the outbox events, for the producer to fix."""
    violations = find_null_violations(
        Dataset(spark, data_dir).outbox(), REQUIRED_FIELDS
    )
    return violations.select("outbox_id", "column_name", "ride_id", "event_time")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides in the completed or the cancelled fact table."""
    return checks.find_duplicate_rides(define_gold(Dataset(spark, data_dir).events()))


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily revenue that comes from duplicate rows and rides completed twice."""
    return checks.overstated_revenue(Dataset(spark, data_dir).events())


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the rule table against the event history."""
    dataset = Dataset(spark, data_dir)
    return checks.run_rule_table(dataset.events(), dataset.rules())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls, range and mean of every column in the three raw tables."""
    dataset = Dataset(spark, data_dir)
    profiles = catalog.profile_tables(
        {name: dataset.discover(name) for name in RAW_TABLES}
    )
    return profiles.drop("column_number")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every silver column."""
    return profiling.profile_nulls(_read_silver(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of every numeric silver column."""
    silver = _read_silver(spark, data_dir)
    stats = profiling.profile(silver.select(*profiling.numeric_columns(silver)))
    return stats.select("column_name", "min_value", "max_value", "mean_value")


def high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event columns with a null rate above 10%."""
    return profiling.high_null_columns(Dataset(spark, data_dir).events())


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric event column's quantiles, which outliers distort less than the mean."""
    return profiling.approximate_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: rides, drivers and passengers with at least 0.1% of all events each."""
    return anomalies.heavy_keys(Dataset(spark, data_dir).events())


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold layer, then list its tables with their columns, types and row counts."""
    root = scratch_folder(spark, "gold")
    refresh_gold(Dataset(spark, data_dir).events(), root)
    return catalog.list_tables(read_gold(spark, root))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, save a catalog entry for silver and each gold table, and return the catalog."""
    catalog_path, _ = _build_gold_and_catalog(spark, data_dir)
    return catalog.read_catalog(spark, catalog_path)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description, lineage and check status of each silver and gold column."""
    catalog_path, gold_tables = _build_gold_and_catalog(spark, data_dir)
    return catalog.data_dictionary(catalog_path, checks.run_checks(gold_tables))


def column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value overlap and join loss between string columns of silver, the outbox and gold."""
    dataset = Dataset(spark, data_dir)
    source_tables = {
        name: dataset.discover(name) for name in ("ride_events", "ride_outbox")
    }
    return column_overlaps(source_tables | define_gold(dataset.events()))


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of incoming fares, ratings and coordinates from the event history."""
    dataset = Dataset(spark, data_dir)
    return drift.drift_alerts(decode_messages(dataset.messages()), dataset.events())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both bronze and the topic."""
    dataset = Dataset(spark, data_dir)
    bronze, pending = (
        df.select(*ARRIVAL_ORDER) for df in (dataset.payloads(), dataset.messages())
    )
    return ingestion.offset_gaps(bronze.union(pending))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lag from event time to message time, per day and partition."""
    return ingestion.ingest_lag(Dataset(spark, data_dir).payloads())


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's events at risk of being dropped under each candidate watermark delay."""
    return ingestion.lateness_losses(
        decode_messages(Dataset(spark, data_dir).messages())
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered to bronze more than once and flag those with conflicting versions."""
    return ingestion.redeliveries(Dataset(spark, data_dir).payloads())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts against silver, per ingestion date."""
    dataset = Dataset(spark, data_dir)
    return ingestion.reconcile_layers(dataset.payloads(), dataset.events())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload keys and JSON types that producers send, and when each was seen."""
    return ingestion.schema_drift(decode_messages(Dataset(spark, data_dir).messages()))


def null_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily null rates and flag spikes relative to the previous week."""
    return alerts.null_rate_alerts(Dataset(spark, data_dir).events())


def cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cancellation rates and flag anomalies relative to the previous two weeks."""
    return alerts.cancellation_alerts(Dataset(spark, data_dir).events())


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with an invalid event sequence and report the type of violation."""
    return anomalies.lifecycle_violations(Dataset(spark, data_dir).events())


def double_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that repeat an earlier one under a new ride ID, which deduplication misses."""
    return anomalies.double_requests(Dataset(spark, data_dir).events())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed rides with unusually high or low fares for their trip length."""
    return anomalies.fare_outliers(Dataset(spark, data_dir).events())


def _build_gold_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[str, dict[str, DataFrame]]:
    """Write the gold layer and the catalog. Return the catalog path and the gold tables."""
    root = scratch_folder(spark, "catalog")
    silver = _read_silver(spark, data_dir)
    gold_tables = refresh_gold(silver, f"{root}/gold")
    catalog.refresh_catalog(silver, f"{root}/gold", f"{root}/catalog")
    return f"{root}/catalog", gold_tables


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_date_parts(
        Dataset(spark, data_dir).discover("ride_events"), "event_time"
    )
