"""Data quality tests, reconciliation, validation profiling and input data audits."""
