"""Idempotent batch jobs that load data from a source into a sink."""
