"""Run data quality checks declared for gold or in a rule table, and diagnose their failures."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    min_by,
    try_multiply,
    when,
)

from kerbside.functions.clock import utc_date
from kerbside.functions.events import is_paid_completion
from kerbside.functions.exact import cents, strict_integer_sum
from kerbside.operators.checks import (
    NOT_NULL,
    UNIQUE,
    Rule,
    count_failures,
    find_duplicate_keys,
)
from kerbside.schemas import EVENT_KEY
from kerbside.sources.files import Location
from kerbside.sources.frames import create_literal_df
from kerbside.sources.scratch import materialize, scratch_folder

# The checks that gold must pass, by table.
GOLD_CHECKS = {
    "completed_rides": [
        Rule("ride_id", NOT_NULL),
        Rule("ride_id", UNIQUE),
        Rule("driver_id", NOT_NULL),
        Rule("fare", NOT_NULL),
    ],
    "cancelled_rides": [Rule("ride_id", NOT_NULL), Rule("ride_id", UNIQUE)],
    "driver_summary": [
        Rule("driver_id", NOT_NULL),
        Rule("driver_id", UNIQUE),
        Rule("ride_count", NOT_NULL),
    ],
    "hourly_demand": [Rule("hour_of_day", NOT_NULL), Rule("hour_of_day", UNIQUE)],
    "daily_cancellation_rate": [Rule("cancellation_pct", NOT_NULL)],
    "driver_ratings": [
        Rule("driver_id", NOT_NULL),
        Rule("driver_id", UNIQUE),
        Rule("avg_rating", NOT_NULL),
    ],
}

# Each rule adds expressions to the query plan, so large rule tables are evaluated in batches.
RULES_PER_PLAN = 250


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Rule]] = GOLD_CHECKS
) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``."""
    results = []
    for name, rules in checks.items():
        column_names = lit([rule.column_name for rule in rules])
        rule_kinds = lit([rule.kind for rule in rules])
        results.append(
            count_failures(tables[name], rules).select(
                lit(name).alias("table_name"),
                get(column_names, "rule_number").alias("column_name"),
                get(rule_kinds, "rule_number").alias("rule_kind"),
                "failures",
                (col("failures") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, results)


def run_rule_table(table: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Evaluate each rule in ``rule_table`` and return its ``outcome``: pass, fail or invalid.

    A rule is invalid if it references an unknown column or rule kind, or a column of the wrong
    type. Invalid rules do not prevent the others from running.
    """
    spark = table.sparkSession
    rule_rows = rule_table.toLocalIterator()
    results = _evaluate_rules(table, list(islice(rule_rows, RULES_PER_PLAN)))
    spill_dir = Location(spark, scratch_folder(spark, "outcomes"))
    while batch := list(islice(rule_rows, RULES_PER_PLAN)):
        _evaluate_rules(table, batch).write.mode("append").parquet(spill_dir.path)
    return (
        results.union(spark.read.parquet(spill_dir.path))
        if spill_dir.exists()
        else results
    )


def find_duplicate_rides(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Find ride IDs that occur more than once in a fact table.

    One distinct timestamp indicates duplicate rows; several indicate that the ride ended more
    than once.
    """
    duplicates = [
        find_duplicate_keys(
            gold[name], ["ride_id"], count_distinct(time_col).alias("distinct_times")
        ).select(lit(name).alias("table_name"), "*")
        for name, time_col in [
            ("completed_rides", "completed_at"),
            ("cancelled_rides", "cancelled_at"),
        ]
    ]
    return reduce(DataFrame.unionByName, duplicates)


def overstated_revenue(events: DataFrame) -> DataFrame:
    """Return the daily revenue reported in gold and the amount due to duplicate rides, in cents.

    ``copied_cents`` comes from duplicate rows, and ``rebilled_cents`` from a ride's completions
    after its first. The remainder, ``net_cents``, counts each ride once. Amounts that overflow
    64 bits are null.
    """
    completions = (
        events.filter(is_paid_completion())
        .groupBy(*EVENT_KEY)
        .agg(F.max(cents("fare")).alias("cents"), count("*").alias("rows"))
    )
    completions = materialize(completions).withColumn(
        "event_date", utc_date("event_time")
    )
    reported = completions.groupBy("event_date").agg(
        strict_integer_sum(try_multiply("cents", "rows")).alias("reported_cents"),
        strict_integer_sum(col("cents")).alias("distinct_cents"),
    )
    net = (
        completions.groupBy("ride_id")
        .agg(
            *[
                min_by(name, "event_time").alias(name)
                for name in ("event_date", "cents")
            ]
        )
        .groupBy("event_date")
        .agg(
            strict_integer_sum(col("cents")).alias("net_cents"),
            count("*").alias("rides"),
        )
    )
    net_cents = when(col("rides").isNull(), 0).otherwise(col("net_cents"))
    daily = reported.join(net, "event_date", "left").withColumn("net_cents", net_cents)
    return daily.selectExpr(
        "event_date",
        "reported_cents",
        "reported_cents - distinct_cents as copied_cents",
        "distinct_cents - net_cents as rebilled_cents",
        "net_cents",
    )


def _evaluate_rules(table: DataFrame, rule_rows: Sequence[Row]) -> DataFrame:
    rules = [_to_rule(row) for row in rule_rows]
    valid_rules = list(dict.fromkeys(rule for rule in rules if rule.fits(table.schema)))
    rule_numbers = {rule: number for number, rule in enumerate(valid_rules)}

    rules_df = create_literal_df(
        table.sparkSession,
        rule_id=pa.array([row.rule_id for row in rule_rows], pa.int64()),
        column_name=pa.array([rule.column_name for rule in rules], pa.string()),
        rule_kind=pa.array([rule.kind for rule in rules], pa.string()),
        rule_number=pa.array([rule_numbers.get(rule) for rule in rules], pa.int32()),
    )
    if valid_rules:
        rules_df = rules_df.join(
            count_failures(table, valid_rules), "rule_number", "left"
        )
    else:
        rules_df = rules_df.withColumn("failures", lit(None).cast("bigint"))
    failures = col("failures")
    outcome = (
        when(failures == 0, "pass").when(failures > 0, "fail").otherwise("invalid")
    )
    return rules_df.select(
        "rule_id", "column_name", "rule_kind", failures, outcome.alias("outcome")
    )


def _to_rule(row: Row) -> Rule:
    allowed = tuple(value for value in row.allowed_values or () if value is not None)
    return Rule(row.column_name, row.rule_kind, row.min_value, row.max_value, allowed)
