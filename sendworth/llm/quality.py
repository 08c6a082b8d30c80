"""Reject documents that are too short, too repetitive, or outside the perplexity band of their language.

Gibberish and markup have high perplexity, while filler and templates have low perplexity, so the band is two-sided.
Perplexity is computed per byte and per word, because padding words with symbols lowers the former and raises the latter.
Separators such as "|" are scored like any other text but not counted as words, so they cannot dilute word perplexity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm import kneser_ney
from sendworth.llm.frames import (
    IDENTITY_COLUMNS,
    join_results,
    identity_columns,
    stored,
    expand_struct,
)
from sendworth.llm.perplexity import compute_log_likelihoods
from sendworth.llm.text_stats import text_statistics
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import release

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BAND_WIDTH_FACTOR = 2.5
# Minimum band half-width as a fraction of the median log perplexity, even for a homogeneous corpus. Near duplicates can
# lower the log perplexity of clean prose by this much, and a few numbers or a foreign quotation can raise it as much.
MIN_BAND_HALF_WIDTH = 0.15
# Below this word count perplexity is noisier, so the band is widened in proportion to the noise.
STABLE_WORD_COUNT = 200

_UNIT_COUNT_COLUMNS = {"byte": "n_bytes", "word": "n_terms"}
_BINS_PER_LOG_UNIT = 1000


def evaluate_quality(
    docs: DataFrame,
    model: DataFrame | None = None,
    iqr_multiplier: float = BAND_WIDTH_FACTOR,
) -> DataFrame:
    """Add the `text_statistics` columns, `base_failed`, `kept`, `byte_perplexity`, `word_perplexity` and `band`.

    `base_failed` flags documents with fewer than 20 words, or over 30 percent of words in repeated windows. `band` is
    "low", "inside" or "high": a language's band extends `iqr_multiplier` interquartile ranges to either side of its
    median log perplexity, and is wider for short documents. A document is `kept` if it passes the base rules and is
    inside the band. `model` comes from `kneser_ney.train`, for example on trusted text. By default it is trained on
    all of `docs`, with texts deduplicated across ids.

    A text that is null or has no words fails the base rules and has null perplexities and band. Long texts are
    scored in full, and `word_perplexity` is infinite if it overflows a double. A null `lang` is treated as its own
    language. Duplicate rows get the same result, and empty input gives empty output.
    """
    scores = (
        _score_with_corpus_model(docs)
        if model is None
        else compute_log_likelihoods(docs, model)
    )
    bands = stored(
        _compute_perplexity_bands(scores.filter("n_words > 0"), iqr_multiplier)
    )
    length_factor = F.sqrt(F.least(F.col("n_words") / STABLE_WORD_COUNT, F.lit(1.0)))
    deviations = {
        unit: (_log_perplexity(unit) - F.col(unit)["median"]) * length_factor
        for unit in _UNIT_COUNT_COLUMNS
    }
    is_high = F.greatest(
        *(deviations[unit] > F.col(unit)["reach"] for unit in _UNIT_COUNT_COLUMNS)
    )
    is_low = F.greatest(
        *(-deviations[unit] > F.col(unit)["reach"] for unit in _UNIT_COUNT_COLUMNS)
    )
    band_results = stored(
        lookup_join(scores.filter("n_words > 0"), bands, ["language"]).select(
            *IDENTITY_COLUMNS,
            *(
                F.exp(_log_perplexity(unit)).alias(f"{unit}_perplexity")
                for unit in _UNIT_COUNT_COLUMNS
            ),
            F.when(is_high, "high")
            .when(is_low, "low")
            .otherwise("inside")
            .alias("band"),
        )
    )
    release(scores, bands)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    with_stats = expand_struct(docs, text_statistics()).withColumn(
        "base_failed", base_failed
    )
    return join_results(with_stats, band_results, "lang").withColumn(
        "kept", ~F.col("base_failed") & (F.col("band") == "inside")
    )


def _score_with_corpus_model(docs: DataFrame) -> DataFrame:
    """Score with a model trained on each text's lowest id only, so duplicates do not deflate its perplexity."""
    texts = docs.select(*identity_columns("lang"), "lang", "text")
    id_ranges = texts.groupBy("variant").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicates = stored(id_ranges.filter("first < last").drop("last"))
    deduplicated = lookup_join(texts, duplicates, ["variant"]).filter(
        F.col("id") == F.coalesce("first", "id")
    )
    model = kneser_ney.train(deduplicated, leave_one_out=True)
    scores = compute_log_likelihoods(docs, model)
    release(duplicates, model)
    return scores


def _log_perplexity(unit: str) -> Column:
    """Return the log perplexity per byte or per word. A text containing only separators counts as one word."""
    return -F.col("log_likelihood") / F.greatest(_UNIT_COUNT_COLUMNS[unit], F.lit(1))


def _compute_perplexity_bands(scores: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Compute the band median and half-width (`reach`) per language and unit from a histogram of distinct texts."""
    bins = (
        F.struct(
            F.lit(unit).alias("unit"),
            F.floor(F.log1p(_log_perplexity(unit)) * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        for unit in _UNIT_COUNT_COLUMNS
    )
    binned = scores.drop("id").distinct().select("language", F.inline(F.array(*bins)))
    window = Window.partitionBy("language", "unit")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    histogram = (
        binned.groupBy("language", "unit", "bin").count().withColumn("reached", cdf)
    )

    def quantile(unit: str, probability: float) -> Column:
        first_bin = F.min(
            F.when(
                (F.col("unit") == unit) & (F.col("reached") >= probability),
                F.col("bin"),
            )
        )
        return F.expm1((first_bin + 0.5) / _BINS_PER_LOG_UNIT)

    band_exprs = []
    for unit in _UNIT_COUNT_COLUMNS:
        median = quantile(unit, 0.5)
        scaled_iqr = iqr_multiplier * (quantile(unit, 0.75) - quantile(unit, 0.25))
        half_width = F.greatest(scaled_iqr, MIN_BAND_HALF_WIDTH * median)
        band_exprs.append(
            F.struct(median.alias("median"), half_width.alias("reach")).alias(unit)
        )
    return histogram.groupBy("language").agg(*band_exprs)
