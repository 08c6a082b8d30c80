"""I/O for input tables, delimited files, warehouse tables and intermediate results."""
