"""Physical plan tests for pushdown, partition pruning and shuffle skew caused by hot keys."""

import re
from statistics import mean

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kerbside import registry
from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.plans.gold import queries as gold
from kerbside.plans.gold.tables import daily_cancellation_rate
from kerbside.sources.scratch import ScratchFolder, materialize
from tests.rows import get_executed_plan
from tests.test_statements import ORDER_SENSITIVE_QUERIES

NUM_ROWS = 900_000
NUM_PARTITIONS = 16

# These models do most of their work in collects and checkpoints, whose plans aren't captured here.
_MODEL_REPORTS = {"adjusted_driver_ratings", "pickup_clusters"}
REPORTS = {
    name: report
    for name, report in registry.REPORTS.items()
    if name not in _MODEL_REPORTS
}
REPORTS["daily_cancellation_rate"] = daily_cancellation_rate
GRAPH_REPORTS = {"cell_flow_rank", "pickup_hotspots", "repeat_pair_rings"}


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(gold.driver_summary(session, sample_dir))
    assert "EqualTo(status,completed)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert scanned_columns == ["ride_id", "status", "driver_id", "fare", "rating"]
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with small tasks and auto-broadcast disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, 2000)
    return session


@pytest.fixture
def passes(monkeypatch):
    """Capture intermediate DataFrames written during the test and disable scratch cleanup."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(ScratchFolder, "discard", lambda *_, **__: None)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture(scope="module")
def burst_events(session):
    """Return events with hot keys concentrated in an eight-minute burst.

    One third of the events share a ride, and another third share a driver and passenger.
    """
    events_df = session.sql(f"""
        with rides as (
            select id % 3 as kind, id div 3 as n, n div 4 as ride, if(kind < 2, 0, ride) as owner
            from range({NUM_ROWS})
        )
        select if(kind = 0, 'hot', kind || 'ride' || ride) as ride_id,
               elt(int(n % 4) + 1, 'requested', 'in_progress', 'completed', 'cancelled') as status,
               timestamp_micros(1767225600000000 + owner * 150000000 + n % 4 * 120000000
                                + ride * 1500) as event_time,
               'driver' || owner % 901 as driver_id, 'passenger' || owner % 3001 as passenger_id,
               -23.6d + owner % 97 / 1000 as origin_lat, -46.7d + owner % 89 / 500 as origin_lon,
               1 + n % 41 / 10 as rating
        from rides
    """)
    return materialize(events_df)


@pytest.fixture(scope="module")
def skewed_events(session):
    """Return events split evenly among duplicates of one event, one hot ride and regular rides.

    Half of the regular rides share the same driver, passenger and location.
    """
    events_df = session.sql(f"""
        with numbered as (
            select id % 3 as kind, if(id % 3 = 0, 4, id div 3) as n from range({NUM_ROWS})
        ), rides as (
            select *, n div 5 as ride, if(kind < 2 or ride % 2 = 0, 0, ride) as owner from numbered
        )
        select if(kind < 2, 'hot' || kind, 'ride' || ride) as ride_id,
               elt(int(n % 5) + 1, 'requested', 'accepted', 'arrived', 'in_progress',
                   if(ride % 7 = 3, 'cancelled', 'completed')) as status,
               timestamp_micros(1767225600000000 + ride * 150000000 + n % 5 * 200000000
                                + pmod(hash(n), 100000000)) as event_time,
               'driver' || owner % 901 as driver_id,
               'passenger' || owner % 3001 as passenger_id,
               -23.6d + owner % 97 / 1000 as origin_lat, -46.7d + owner % 89 / 500 as origin_lon,
               -23.6d + owner % 83 / 1000 as dest_lat, -46.7d + owner % 79 / 500 as dest_lon,
               8 + n % 9973 / 100 as fare, 1 + n % 41 / 10 as rating
        from rides
    """)
    return materialize(events_df)


def _shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle in an already executed query."""
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            children = node.children()
            nodes.extend(children.apply(i) for i in range(children.size()))
    return sizes


def _is_balanced(df: DataFrame) -> bool:
    """Return whether every shuffle partition is at most three times its shuffle's mean size.

    Partitions of up to one byte per input event are assumed to hold only aggregates and are
    exempt. The smallest hot key group takes about three bytes per input event.
    """
    return all(
        max(sizes) <= max(NUM_ROWS, 3 * mean(sizes)) for sizes in _shuffle_sizes(df)
    )


def _assert_scalable_plans(*dfs: DataFrame) -> None:
    for df in dfs:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_executed_plan(df)
        )
        assert _is_balanced(df), str([(max(s), mean(s)) for s in _shuffle_sizes(df)])


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_hot_keys_do_not_skew_shuffles(skewed_events, passes, name):
    report_df = REPORTS[name](skewed_events)
    # Later iterations of a graph algorithm have the same plan as the first few.
    _assert_scalable_plans(report_df, *(passes[:5] if name in GRAPH_REPORTS else []))


@pytest.mark.parametrize("name", ORDER_SENSITIVE_QUERIES)
def test_event_bursts_do_not_skew_shuffles(burst_events, passes, name):
    _assert_scalable_plans(REPORTS[name](burst_events), *passes)


@pytest.mark.parametrize(
    "query", [gold.daily_rate_incremental, gold.driver_summary_upsert]
)
def test_incremental_updates_prune_partitions(spark, awkward_dir, passes, query):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    query(session, awkward_dir)
    partition_filters = [
        re.findall(r"silver-.*?PartitionFilters: (..)", get_executed_plan(df))
        for df in passes
    ]
    rebuild_filters, *update_filters = filter(None, partition_filters)
    assert (
        rebuild_filters == ["[]"]
        and update_filters
        and not any("[]" in filters for filters in update_filters)
    )


@pytest.mark.parametrize("key", ["ride_id", "driver_id"])
def test_balance_check_detects_skew_in_naive_window(skewed_events, key):
    completed_df = (
        skewed_events.where("status = 'completed'").select(key, "event_time").distinct()
    )
    ranked_df = completed_df.selectExpr(
        f"rank() over (partition by {key} order by event_time)"
    )
    get_executed_plan(ranked_df)
    assert not _is_balanced(ranked_df)
