"""End-to-end pipelines: enrichment, export and load, model build and dashboard refresh."""
