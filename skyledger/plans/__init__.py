"""Idempotent batch jobs that take DataFrames and write to a warehouse."""
