"""Structured Streaming jobs that incrementally update warehouse tables.

Rows may arrive months late and must still be counted, so no job uses a watermark: results depend only on the input
rows, not on arrival order or batch boundaries. State that can never expire is stored in the warehouse tables
rather than on the executors. Every job can restart without losing or duplicating rows.
"""
