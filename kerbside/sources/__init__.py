"""Data sources and sinks: topics, date-partitioned tables, keyed tables and scratch storage."""
