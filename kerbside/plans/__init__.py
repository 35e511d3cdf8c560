"""Lakehouse batch jobs, with one package per subject area."""
