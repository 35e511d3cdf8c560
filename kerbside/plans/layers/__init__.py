"""Event pipeline stages: publish to the topic, ingest into bronze and transform into silver."""
