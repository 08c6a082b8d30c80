"""Table partitioning schemes that let a batch read and rewrite only the affected partitions."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

PARTITION_ROWS_SETTING = "spark.sendworth.partitionRows"
DEFAULT_PARTITION_ROWS = 5_000_000
# Keys without a numeric suffix are hashed into this many partitions.
HASHED_PARTITIONS = 16
# Range numbers wrap at this value, which caps a table's partition count regardless of its ids.
MAX_RANGES = 2**18

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column `name`, derived from the `source` column by a SQL `expression`."""

    name: str
    source: str
    expression: str

    def values_in(self, df: DataFrame) -> list:
        """Collect the distinct partition values for the rows in `df`."""
        return [
            value
            for (value,) in df.select(F.expr(self.expression)).distinct().collect()
        ]

    def among(self, values: list) -> Column:
        """Build a partition-pruning predicate that matches the given partition values."""
        in_values = F.col(self.name).isin(
            [value for value in values if value is not None]
        )
        return in_values | F.isnull(self.name) if None in values else in_values

    def folder(self, value: object) -> str:
        """Return the partition directory name for a date, number or null value."""
        return f"{self.name}={_NULL_PARTITION if value is None else value}"


def partition_by_day(column: str) -> Partitioning:
    """Return a partitioning with one partition per value of a date column."""
    return Partitioning(column, column, column)


def partition_by_range(df: DataFrame, column: str) -> Partitioning:
    """Return a partitioning by month for dates and timestamps, or by ranges of the numeric suffix for ids.

    Ids are issued in order, so a batch of recent ids spans few ranges. The range width is fixed at table creation,
    based on the density of ids in `df`, to target about `spark.sendworth.partitionRows` rows per partition.
    """
    if isinstance(df.schema[column].dataType, (DateType, TimestampNTZType)):
        return Partitioning("month", column, f"trunc(cast({column} as date), 'month')")
    suffix_expr = f"try_cast(regexp_extract(cast({column} as string), '[0-9]{{1,18}}$', 0) as bigint)"
    suffixes_df = df.select(F.expr(suffix_expr).alias("number"))
    count, quartiles = suffixes_df.agg(
        F.count("number"), F.percentile_approx("number", [0.25, 0.75], 100)
    ).first()
    id_spacing = 2 * (quartiles[1] - quartiles[0]) / count if count else 0
    target_rows = int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    range_width = min(math.ceil(target_rows * (id_spacing or 1)), 10**18)
    hash_expr = f"-1 - pmod(hash({column}), {HASHED_PARTITIONS})"
    return Partitioning(
        "key_range",
        column,
        f"coalesce({suffix_expr} div {range_width} % {MAX_RANGES}, {hash_expr})",
    )
