"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions import quoted
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import is_materialized, materialize

BROADCAST_BYTES_SETTING = "spark.sendworth.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20
HOT_KEY_SAMPLE_FRACTION = 0.01
ROW_ID_COLUMNS = ("transfer_id", "feed_id", "row_no")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table with one or a few rows per key, as a left, inner, semi or anti join.

    `lookup_df` is broadcast only if its size is within `spark.sendworth.broadcastBytes`. If the planner's estimate
    exceeds that, it is materialized and measured. If it is still too large, this falls back to a shuffle join that
    salts the hot keys of `rows`. With `null_safe`, null keys match each other.
    """
    if not (is_materialized(lookup_df) or is_broadcastable(lookup_df)):
        lookup_df = materialize(lookup_df)
    if not is_broadcastable(lookup_df):
        return salted_join(rows, lookup_df, on, how, null_safe)
    return _join_on_keys(rows, F.broadcast(lookup_df), on, how, null_safe)


def with_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of `summary`, which has one row per `by` group, or a single row if `by` is empty."""
    if by:
        return lookup_join(rows, summary, by, null_safe=True)
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the broadcast threshold."""
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold_bytes
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return keys with more than half an average partition's rows, and each key's salt bucket count (`_ways`).

    By definition there are fewer than two hot keys per shuffle partition. Sampling only affects how rows are
    distributed; a misclassified key is still joined correctly.
    """
    counts = (
        rows.select(*on)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=1)
        .groupBy(*on)
        .agg(F.count("*").alias("_n"))
    )
    share = F.col("_n") / counts.agg(F.sum("_n")).scalar()
    num_salts = F.ceil(share * 2 * get_shuffle_partitions(rows.sparkSession)).cast(
        "int"
    )
    return materialize(
        counts.select(*on, num_salts.alias("_ways")).filter(F.col("_ways") > 1)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join like `lookup_join`, but skip the size check and always salt hot keys. Use when `lookup_df` grows with `rows`."""
    hot_keys = F.broadcast(find_hot_keys(rows, on))
    if hot_keys.isEmpty():
        return _join_on_keys(rows, lookup_df, on, how, null_safe)
    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = _join_on_keys(
        rows.withColumn("_salt", _salt(rows, on)), hot_keys, on, "left", True
    )
    salted_df = salted_df.withColumn("_salt", F.pmod("_salt", num_salts))
    replicated_df = _join_on_keys(lookup_df, hot_keys, on, "left", True).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_on_keys(
        salted_df.drop("_ways"),
        replicated_df.drop("_ways"),
        [*on, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def _salt(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a salt that varies within a join key and is deterministic across task retries.

    Hashes the row's id columns or, if there are none, all hashable non-key columns. The input partition id is
    included so that even identical rows get different salts in different partitions.
    """
    non_key_cols = [
        name for name, dtype in rows.dtypes if name not in on and "map<" not in dtype
    ]
    hash_cols = [
        name for name in non_key_cols if name in ROW_ID_COLUMNS
    ] or non_key_cols
    return F.xxhash64(F.spark_partition_id(), *map(quoted, hash_cols))


def _join_on_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in on}
    key_pairs = [(F.col(left), F.col(right)) for left, right in key_aliases.items()]
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
