"""Tests that queries with reference SQL match it on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from kerbside.operators.slices import SLICE_ROWS_SETTING
from kerbside.registry import discover_queries
from kerbside.session import run_concurrently
from kerbside.statements import load_statement, list_statement_names
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()

# Streaming queries reuse the reference SQL of the batch job their final output must match.
STATEMENTS = {name: name for name in list_statement_names() if name in QUERIES} | {
    "bronze_ingest": "bronze_envelope",
    "silver_clean": "silver_replay",
    "stream_driver_totals": "driver_summary",
}

# Queries that sort rows within each key.
ORDER_SENSITIVE_QUERIES = [
    "double_requests",
    "driver_overlaps",
    "driver_rolling_rating",
    "rebooking_after_cancel",
    "status_transitions",
]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir):
        expected = run_sql(load_statement(STATEMENTS[name]), data_dir)
        assert expected.num_rows or data_dir == empty_dir
        assert_same_rows(QUERIES[name](spark.newSession(), data_dir), expected)

    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize("name", ORDER_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_with_small_slices(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 2)
    assert_same_rows(
        QUERIES[name](session, awkward_dir), run_sql(load_statement(name), awkward_dir)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "approx_column_quantiles": 42,
        "data_dictionary": 57,
        "demand_forecast": 168,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
