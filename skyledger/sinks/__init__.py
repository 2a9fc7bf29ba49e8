"""Sinks for the tables and files that jobs write."""
