"""Gold-layer business tables, built from silver by full refresh or incrementally."""
