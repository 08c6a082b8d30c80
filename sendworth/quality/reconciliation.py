"""Reconcile total volume across pipeline layers to detect lost or double-counted amounts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds, to_wide_decimal
from sendworth.models.customers import MONETARY_PENNIES_COLUMN
from sendworth.models.marts import CUSTOMER_RFM
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECONCILIATION_TABLE = "reconciliation"

TOLERANCE_PENNIES = 1


def reconcile(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with a total in pounds per layer name, and `passed` if all totals agree to within a penny.

    Each layer is a single-column DataFrame of integer pennies. The comparison uses exact totals regardless of size.
    An empty layer has a null total, which is compared as zero.
    """
    layer_totals = (
        df.select(F.lit(name), F.sum(to_wide_decimal(df.columns[0])))
        for name, df in layers.items()
    )
    amounts = reduce(DataFrame.union, layer_totals).toDF("layer", "amount")
    totals = amounts.agg(
        *(
            F.sum(F.when(F.col("layer") == name, F.col("amount"))).alias(name)
            for name in layers
        )
    )
    totals_or_zero = [F.coalesce(name, F.lit(0)) for name in layers]
    passed = F.greatest(*totals_or_zero) - F.least(*totals_or_zero) <= TOLERANCE_PENNIES
    return totals.select(
        *(to_pounds(name).cast("double").alias(name) for name in layers),
        passed.alias("passed"),
    )


def reconcile_customer_mart(
    warehouse: Warehouse,
    staged: DataFrame,
    upstream: Mapping[str, DataFrame] | None = None,
) -> bool:
    """Return whether the stored customer mart's total volume matches staging and any `upstream` layers.

    The totals are written to `reconciliation`, and logged if they do not reconcile.
    """
    layers_gbp = {**(upstream or {}), "staging_v": staged.select("send_amount_gbp")}
    layers = {
        name: df.select(to_pennies(df.columns[0]).alias("amount"))
        for name, df in layers_gbp.items()
    }
    layers["mart_v"] = warehouse.read(CUSTOMER_RFM.table).select(
        MONETARY_PENNIES_COLUMN
    )
    totals = warehouse.replace(RECONCILIATION_TABLE, reconcile(layers)).first().asDict()
    passed = totals.pop("passed")
    if passed:
        log.info("volumes reconcile")
    else:
        log.warning("volumes do not reconcile: %s", totals)
    return passed
