"""Readers for the input tables, landing directories and JSON files."""
