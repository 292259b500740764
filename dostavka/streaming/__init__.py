"""Incremental reports over order data that arrives as appended files."""
