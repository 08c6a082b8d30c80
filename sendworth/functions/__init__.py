"""Column expressions shared by the jobs. All use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning other values unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats special characters literally."""
    return f"`{name.replace('`', '``')}`"
