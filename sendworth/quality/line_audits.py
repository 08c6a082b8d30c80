"""Audits for data quality issues in raw invoice lines that cleaning and the roll-up silently ignore."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.cleaning import normalized_customer_id
from sendworth.functions.money import is_finite
from sendworth.operators.joins import find_hot_keys, lookup_join
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import materialize

LINES_PER_TASK = 500_000


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find groups of lines that are identical except for row_no, with the value added by the duplicates.

    Most lines are unique, so map-side aggregation would hold a task's entire input in memory. The lines are first
    repartitioned to about `LINES_PER_TASK` rows per partition. Only the few hot keys that would skew a partition
    are aggregated before the shuffle.
    """
    key_columns = [name for name in lines.columns if name != "row_no"]
    n_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        math.ceil(lines.count() / LINES_PER_TASK),
    )
    hot_keys = find_hot_keys(lines, key_columns).select(*key_columns)
    hot_lines, other_lines = (
        lookup_join(lines, hot_keys, key_columns, how, null_safe=True)
        for how in ("left_semi", "left_anti")
    )
    return _group_duplicates(
        other_lines.repartition(n_partitions, *key_columns), key_columns
    ).union(_group_duplicates(hot_lines, key_columns))


def _group_duplicates(lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    surplus = (
        (F.col("n_copies") - 1).cast("double") * F.col("quantity") * F.col("price")
    )
    return (
        lines.groupBy(*key_columns)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
        .select(
            "first_row_no",
            "last_row_no",
            "invoice",
            "n_copies",
            F.when(is_finite("quantity") & is_finite("price"), surplus).alias(
                "surplus_gbp"
            ),
        )
    )


def invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Find invoices with multiple customers or countries, and report the first non-null value of each."""
    variants = materialize(
        lines.filter(F.col("invoice").isNotNull())
        .groupBy("invoice", "customer_id", "country")
        .agg(F.count("*").alias("n_lines"), F.min("row_no").alias("row_no"))
    )
    candidate_invoices = (
        variants.groupBy("invoice").count().filter(F.col("count") > 1).select("invoice")
    )
    return (
        lookup_join(variants, candidate_invoices, ["invoice"], "left_semi")
        .withColumn("customer_id", normalized_customer_id())
        .groupBy("invoice")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.count_distinct("country").alias("n_countries"),
            _first_non_null("customer_id").alias("first_customer_id"),
            _first_non_null("country").alias("first_country"),
        )
        .filter((F.col("n_customers") > 1) | (F.col("n_countries") > 1))
    )


def _first_non_null(name: str) -> Column:
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("row_no")))
