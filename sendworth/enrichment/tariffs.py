"""Build the corridor dimension, deriving the fee rate, minimum fee and FX spread from each corridor's name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions.draws import NUM_BUCKETS, draw
from sendworth.functions.money import round_exact

ROUTE_COLUMNS = ("source_country", "dest_country", "dest_currency")


class TariffRange(NamedTuple):
    """Sampling range for one tariff component, with `purpose` as its hash salt."""

    purpose: str
    low: float
    high: float
    decimals: int

    def at(self, bucket: Column) -> Column:
        """Map a hash bucket to a rounded tariff value in this range."""
        return round_exact(
            self.low + bucket / NUM_BUCKETS * (self.high - self.low), self.decimals
        )


# Units: fee as a fraction of the amount, minimum fee in GBP, spread as a fraction of the rate.
TARIFF_RANGES = {
    "fee_pct": TariffRange("fee", 0.004, 0.012, 4),
    "min_fee_gbp": TariffRange("min", 0.5, 2.0, 2),
    "fx_spread": TariffRange("spr", 0.004, 0.015, 4),
}


def build_corridor_dimension(routed_transfers: DataFrame) -> DataFrame:
    """Return one row per corridor used by the transfers, with its tariffs.

    Conflicting countries or currencies within a corridor resolve to the maximum non-null value.
    """
    return (
        routed_transfers.filter(F.col("corridor").isNotNull())
        .select("corridor", *ROUTE_COLUMNS)
        .distinct()
        .groupBy("corridor")
        .agg(*(F.max(name).alias(name) for name in ROUTE_COLUMNS))
        .withColumns(
            {
                name: band.at(draw(band.purpose, "corridor"))
                for name, band in TARIFF_RANGES.items()
            }
        )
    )
