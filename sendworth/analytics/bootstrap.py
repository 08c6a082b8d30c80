"""Bootstrap confidence interval for the top-decile share, computed without materializing resamples.

Sampling N customers with replacement is a multinomial draw, which can be split into two stages:
first allocate draws to volume bands, then distribute them within each band. The first stage
needs only the band sizes and also determines how many of a band's draws are in the top decile. The second runs
in parallel per band, over distinct volumes rather than customers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.draws import SEED
from sendworth.functions.money import percent
from sendworth.models.concentration import top_decile_share
from sendworth.operators.bands import magnitude_band
from sendworth.operators.distribution import value_distribution
from sendworth.operators.joins import with_summary
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import materialize

RESAMPLES = 500
CONFIDENCE = 0.95
BANDS_PER_E_FOLD = 16
CELLS_IN_MEMORY = 2_000_000


def bootstrap_top_decile_share(
    volumes: DataFrame, resamples: int = RESAMPLES, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return one row with the exact top-decile share and its confidence interval, for positive-volume customers."""
    volume_counts = materialize(
        volumes.where(F.col("volume") > 0)
        .groupBy("volume")
        .agg(F.count("*").alias("customers"))
        .withColumn("band", magnitude_band("volume", BANDS_PER_E_FOLD))
    )
    band_sizes = dict(volume_counts.groupBy("band").agg(F.sum("customers")).collect())
    tail_prob = (1 - confidence) / 2
    # Each row is expensive to process, so set the partition count explicitly instead of sizing partitions by bytes.
    interval = (
        volume_counts.repartition(
            get_shuffle_partitions(volume_counts.sparkSession), "band"
        )
        .groupBy("band")
        .applyInPandas(
            _band_resampler(band_sizes, resamples),
            "resample bigint, top bigint, total bigint",
        )
        .groupBy("resample")
        .agg(percent(F.sum("top"), F.sum("total")).alias("share"))
        .agg(
            F.percentile("share", tail_prob).alias("low_pct"),
            F.percentile("share", 1 - tail_prob).alias("high_pct"),
        )
    )
    observed = (
        value_distribution(volume_counts, "volume", weight="customers", descending=True)
        .groupBy(F.col("n_total").alias("n_customers"))
        .agg(top_decile_share().alias("share_pct"))
    )
    return with_summary(observed, interval)


def _allocate_band_draws(
    band_sizes: dict[int, int], resamples: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each band's total and top-decile draw counts for every resample."""
    if not band_sizes:
        return {}
    bands = sorted(band_sizes, reverse=True)
    sizes = np.array([band_sizes[band] for band in bands])
    n_customers = sizes.sum()
    draws = np.random.default_rng(SEED).multinomial(
        n_customers, sizes / n_customers, size=resamples
    )
    top_draws = np.clip(
        max(1, n_customers // 10) - (draws.cumsum(axis=1) - draws), 0, draws
    )
    return {
        band: (draws[:, index], top_draws[:, index]) for index, band in enumerate(bands)
    }


def _band_resampler(
    band_sizes: dict[int, int], resamples: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    draws_by_band = _allocate_band_draws(band_sizes, resamples)

    def resample_band(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("volume", ascending=False)
        band = int(pdf["band"].iloc[0])
        volumes = pdf["volume"].to_numpy()
        customer_counts = pdf["customers"].to_numpy()
        draws, top_draws = draws_by_band[band]
        rng = np.random.default_rng([SEED, band])
        top_volume, total_volume = np.zeros((2, resamples), dtype=np.int64)
        chunk_size = max(1, CELLS_IN_MEMORY // len(pdf))
        for start in range(0, resamples, chunk_size):
            chunk = slice(start, start + chunk_size)
            counts = rng.multinomial(
                draws[chunk], customer_counts / customer_counts.sum()
            )
            top_volume[chunk] = (
                np.clip(
                    top_draws[chunk, None] - (counts.cumsum(axis=1) - counts), 0, counts
                )
                @ volumes
            )
            total_volume[chunk] = counts @ volumes
        return pd.DataFrame(
            {"resample": np.arange(resamples), "top": top_volume, "total": total_volume}
        )

    return resample_band
