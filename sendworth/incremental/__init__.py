"""Incrementally update warehouse tables from batches of changes, writing only the affected data."""
