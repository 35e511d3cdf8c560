"""Erase passenger data for right-to-be-forgotten requests.

Each step finds and rewrites only the data still to be erased, so runs are idempotent and resumable.
No intermediate result contains an erased row. The passenger list may be of any size.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    split,
)

from kerbside.functions.clock import partition_date
from kerbside.lakehouse import Lakehouse
from kerbside.operators.joins import lookup_join
from kerbside.operators.parsing import parse_payloads
from kerbside.operators.screening import split_by_bloom_filter
from kerbside.plans.gold.refresh import list_retained_versions, read_gold, refresh_gold
from kerbside.sources.dated import (
    DatePartitionedTable,
    as_they_come,
    collect_distinct_dates,
)
from kerbside.sources.frames import replace_table
from kerbside.sources.scratch import materialize

log = logging.getLogger(__name__)

_PASSENGER_KEY = ["passenger_id"]
# The gold tables that contain passenger IDs.
_FACT_TABLES = ["completed_rides", "cancelled_rides"]
_LENGTH_BUCKETS = 256


def erase_passengers(lakehouse: Lakehouse, requests: DataFrame) -> DataFrame:
    """Erase each requested ``passenger_id`` from every layer and return an audit report.

    Matching events are deleted from silver and gold is rebuilt. Bronze and the quarantine keep every
    message to avoid offset gaps, but matching payloads are set to null. Retained versions of the two
    gold fact tables are also purged. Null and empty IDs are ignored; others are matched exactly.

    Returns ``rows_before``, ``rows_after`` and ``erased_count`` per table and date that had rows.
    """
    passenger_ids = materialize(
        requests.select(*_PASSENGER_KEY).filter("passenger_id <> ''").distinct()
    )
    for table in (lakehouse.bronze, lakehouse.quarantine, lakehouse.silver):
        table.recover()
        for folder in table.leftovers():
            log.warning(
                "An interrupted job left rows in %s; remove that folder", folder
            )
    counts_before = materialize(_count_stored_rows(lakehouse, "rows_before"))

    # Erase bronze first so that a replay cannot restore events already deleted from silver.
    _erase_payloads(lakehouse.bronze, passenger_ids)
    _erase_payloads(lakehouse.quarantine, passenger_ids)
    _erase_events(lakehouse.silver, passenger_ids)
    _erase_gold(lakehouse, passenger_ids)

    counts_after = materialize(_count_stored_rows(lakehouse, "rows_after"))
    report = counts_before.join(
        counts_after, ["table_name", "stored_date"], "left"
    ).fillna(0, "rows_after")
    return report.withColumn("erased_count", col("rows_before") - col("rows_after"))


def _erase_payloads(table: DatePartitionedTable, passenger_ids: DataFrame) -> None:
    if not table.location.exists():
        return
    join_keys = [*table.key, table.time_column]
    candidate_ids, _ = split_by_bloom_filter(
        _extract_candidate_ids(table.read(), join_keys, passenger_ids),
        passenger_ids,
        _PASSENGER_KEY,
    )
    matched_ids = lookup_join(candidate_ids, passenger_ids, _PASSENGER_KEY, "left_semi")
    matched_keys = materialize(
        matched_ids.select(*join_keys, lit(True).alias("is_hit")).distinct()
    )
    if dates := collect_distinct_dates(matched_keys, table.time_column):
        candidates, unmatched = split_by_bloom_filter(
            table.read_dates(dates), matched_keys, join_keys
        )
        flagged = lookup_join(candidates, matched_keys, join_keys, "left")
        redacted = flagged.withColumn("payload", expr("if(is_hit, null, payload)"))
        table.replace_dates(table.reunited(unmatched, redacted), as_they_come)


def _extract_candidate_ids(
    messages: DataFrame, keep_columns: list[str], passenger_ids: DataFrame
) -> DataFrame:
    """Return a row for each message's parsed passenger ID and each substring between double quotes.

    The substrings catch IDs in malformed messages. Most are JSON keys and punctuation, so those
    whose length bucket matches no requested ID are filtered out before any shuffle.
    """

    def get_length_bucket(column: Column | str) -> Column:
        return octet_length(column) % _LENGTH_BUCKETS

    buckets = [
        bucket
        for (bucket,) in passenger_ids.select(get_length_bucket(*_PASSENGER_KEY))
        .distinct()
        .collect()
    ]
    parsed = parse_payloads(messages, [*keep_columns, "payload"], _PASSENGER_KEY)
    quoted_tokens = F.slice("parts", 2, greatest(array_size("parts") - 2, lit(0)))
    return (
        parsed.withColumn("parts", split("payload", '"'))
        .select(
            *keep_columns,
            explode(concat(quoted_tokens, array(*_PASSENGER_KEY))).alias(
                *_PASSENGER_KEY
            ),
        )
        .filter(get_length_bucket(*_PASSENGER_KEY).isin(buckets))
    )


def _erase_events(silver: DatePartitionedTable, passenger_ids: DataFrame) -> None:
    all_candidates, _ = split_by_bloom_filter(
        silver.read(), passenger_ids, _PASSENGER_KEY
    )
    if dates := collect_distinct_dates(
        lookup_join(all_candidates, passenger_ids, _PASSENGER_KEY, "left_semi"),
        "event_time",
    ):
        candidates, unmatched = split_by_bloom_filter(
            silver.read_dates(dates), passenger_ids, _PASSENGER_KEY
        )
        false_positives = lookup_join(
            candidates, passenger_ids, _PASSENGER_KEY, "left_anti"
        )
        silver.rewrite(dates, silver.reunited(unmatched, false_positives), as_they_come)


def _erase_gold(lakehouse: Lakehouse, passenger_ids: DataFrame) -> None:
    spark = lakehouse.spark
    root = lakehouse.gold_root
    file_format = lakehouse.file_format
    gold = refresh_gold(lakehouse.silver.read(), root, file_format)
    for name in _FACT_TABLES:
        for path in list_retained_versions(spark, root, name):
            df = spark.read.load(path, file_format, gold[name].schema)
            candidates, unmatched = split_by_bloom_filter(
                df, passenger_ids, _PASSENGER_KEY
            )
            if not lookup_join(
                candidates, passenger_ids, _PASSENGER_KEY, "left_semi"
            ).isEmpty():
                false_positives = lookup_join(
                    candidates, passenger_ids, _PASSENGER_KEY, "left_anti"
                )
                replace_table(
                    materialize(unmatched.union(false_positives)), path, file_format
                )


def _count_stored_rows(lakehouse: Lakehouse, count_column: str) -> DataFrame:
    """Count stored rows per table and date, excluding bronze rows with a null payload."""
    gold = read_gold(lakehouse.spark, lakehouse.gold_root, lakehouse.file_format)
    tables = {"bronze": lakehouse.bronze.read(), "silver": lakehouse.silver.read()}
    tables |= {fact: gold[fact] for fact in _FACT_TABLES if fact in gold}
    counts = [
        df.groupBy(
            lit(table_name).alias("table_name"), partition_date().alias("stored_date")
        ).agg(count("payload" if table_name == "bronze" else "*").alias(count_column))
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)
