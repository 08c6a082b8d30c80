"""Enrichment lookup tables, read from a data directory or built from illustrative defaults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sendworth.enrichment.routing import FALLBACK_SOURCE
from sendworth.sources.tables import SCHEMAS, create_local_dataframe, read_table

# Illustrative mid rates in currency units per GBP, with their as-of label.
RATES_AS_OF = "2024-01-01 (illustrative, static)"
MID_RATES = {
    "GBP": 1.00,
    "EUR": 1.17,
    "USD": 1.27,
    "INR": 105.0,
    "NGN": 1150.0,
    "PKR": 355.0,
    "PLN": 5.05,
    "PHP": 71.0,
    "BDT": 139.0,
    "KES": 200.0,
    "RON": 5.80,
    "AUD": 1.93,
    "ZAR": 23.5,
    "GHS": 15.5,
    "LKR": 400.0,
}

# Currency code by country.
CURRENCIES = {
    "India": "INR",
    "Nigeria": "NGN",
    "Pakistan": "PKR",
    "Poland": "PLN",
    "Philippines": "PHP",
    "Bangladesh": "BDT",
    "Kenya": "KES",
    "Romania": "RON",
    "France": "EUR",
    "Germany": "EUR",
    "Spain": "EUR",
    "Portugal": "EUR",
    "Italy": "EUR",
    "Netherlands": "EUR",
    "Ireland": "EUR",
    "USA": "USD",
    "Australia": "AUD",
    "South Africa": "ZAR",
    "Ghana": "GHS",
    "Sri Lanka": "LKR",
    "United Kingdom": "GBP",
}

# Share of senders assigned to each destination, by source country.
DESTINATION_SHARES = {
    "United Kingdom": {
        "India": 0.18,
        "Nigeria": 0.12,
        "Poland": 0.12,
        "Pakistan": 0.10,
        "France": 0.08,
        "Germany": 0.07,
        "Philippines": 0.06,
        "Bangladesh": 0.06,
        "Romania": 0.06,
        "Kenya": 0.05,
        "USA": 0.05,
        "Ghana": 0.05,
    },
    "EIRE": {
        "India": 0.15,
        "Poland": 0.20,
        "Romania": 0.15,
        "Nigeria": 0.12,
        "USA": 0.10,
        "Philippines": 0.10,
        "Pakistan": 0.08,
        "Ghana": 0.10,
    },
    "Germany": {
        "Poland": 0.22,
        "Romania": 0.18,
        "India": 0.14,
        "USA": 0.12,
        "Philippines": 0.10,
        "Nigeria": 0.12,
        "Ghana": 0.12,
    },
    "France": {
        "India": 0.16,
        "Portugal": 0.20,
        "Romania": 0.16,
        "USA": 0.12,
        "Philippines": 0.12,
        "Nigeria": 0.12,
        "Ghana": 0.12,
    },
    FALLBACK_SOURCE: {
        "India": 0.20,
        "Nigeria": 0.15,
        "Philippines": 0.15,
        "Pakistan": 0.12,
        "Poland": 0.10,
        "USA": 0.10,
        "Bangladesh": 0.10,
        "Kenya": 0.08,
    },
}


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for destination weights, country currencies and FX mid rates."""

    dest_weights: DataFrame
    country_currency: DataFrame
    fx_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        """Read the three lookup tables from a data directory."""
        return cls(
            *(
                read_table(spark, data_dir, table)
                for table in ("dest_weights", "country_currency", "fx_rates")
            )
        )

    @classmethod
    def illustrative(cls, spark: SparkSession) -> Lookups:
        """Build static defaults for running without lookup tables. The values are plausible, not market data."""
        weights = [
            (source, destination, round(share * 10_000))
            for source, shares in DESTINATION_SHARES.items()
            for destination, share in shares.items()
        ]
        return cls(
            create_local_dataframe(spark, weights, SCHEMAS["dest_weights"]),
            create_local_dataframe(
                spark, CURRENCIES.items(), SCHEMAS["country_currency"]
            ),
            create_local_dataframe(
                spark,
                [(*rate, RATES_AS_OF) for rate in MID_RATES.items()],
                SCHEMAS["fx_rates"],
            ),
        )
