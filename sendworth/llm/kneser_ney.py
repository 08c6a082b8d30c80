"""Train one interpolated modified Kneser-Ney model per language on UTF-8 byte n-grams.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Bytes need no vocabulary or tokenization, so all languages and unusual tokens are modelled the same way. All n-grams
of all texts are counted, without pruning.

An n-gram is packed into an integer with its last byte least significant. The model is a table of parallel arrays:
the sorted `hashes` of n-grams and contexts, and their `values`, which are log probabilities and log back-off weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm.arrays import flatten, mix64, run_bounds
from sendworth.llm.frames import stored, encode_utf8
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import release

MAX_ORDER = 5
GRAM_BITS = 8 * MAX_ORDER
ALPHABET_SIZE = 256
SHARD_ENTRIES = 2**15
# Discounts for counts of 1, 2 and 3+, used when an order has too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Start-of-text padding. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF
_COUNT_BATCH_SIZE = 2**21
_MAX_BUFFERED_PER_TASK = 2**21


def language_key() -> Column:
    """Hash `lang` to a numeric key. Null is treated as its own language."""
    return F.xxhash64(F.col("lang").cast("string"))


def train(
    docs: DataFrame, order: int = MAX_ORDER, leave_one_out: bool = False
) -> DataFrame:
    """Train and materialize a model from the `lang` and `text` columns.

    Returns (shard, order, entries, hashes, values), with hashes in ascending order across shards.

    Set `leave_one_out` if the model will score its own training texts. Each n-gram's probability is then estimated
    with one of its occurrences held out, so that gibberish does not score well just because it was memorized.

    Null and empty texts are ignored, and duplicate rows are all counted. Empty input gives a model with no entries.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order is from 1 to {MAX_ORDER}")
    counts = stored(
        _count_ngrams(
            docs.select(language_key().alias("language"), encode_utf8().alias("text")),
            order,
        )
    )
    adjusted_counts = stored(_add_continuation_counts(counts, order))
    discounted = stored(_apply_discounts(adjusted_counts))
    entries = _interpolate_probabilities(discounted, order, leave_one_out)
    model = stored(
        _pack_model_shards(entries, adjusted_counts.count()).withColumn(
            "order", F.lit(order)
        )
    )
    release(counts, adjusted_counts, discounted)
    return model


def iter_ngram_chunks(
    data: np.ndarray, bounds: np.ndarray, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each `chunk_size` bytes, yield the n-gram ending at each byte and the chunk-relative bounds of all texts."""
    for begin in range(0, len(data), chunk_size):
        end = min(begin + chunk_size, len(data))
        lookback = min(begin, 7)
        padded = np.concatenate(
            [np.zeros(7 - lookback, np.uint8), data[begin - lookback : end]]
        )
        grams = np.ndarray(end - begin, ">u8", padded, strides=(1,)).astype(np.uint64)
        grams &= np.uint64(ALPHABET_SIZE**order - 1)
        for prefix_len in range(1, order):
            pad_positions = bounds[:-1] + prefix_len - 1
            pad_positions = pad_positions[
                (pad_positions >= begin) & (pad_positions < np.minimum(bounds[1:], end))
            ]
            grams[pad_positions - begin] |= np.uint64(
                int.from_bytes(
                    bytes([_START_SYMBOL] * (order - prefix_len) + [0] * prefix_len),
                    "big",
                )
            )
        yield grams, np.clip(bounds, begin, end) - begin


def hash_ngram_entries(
    language: np.ndarray, grams: np.ndarray, kind: np.ndarray | int
) -> np.ndarray:
    """Return the lookup hash of each model entry. `kind` is n for an n-gram and -n for an n-gram context."""
    tags = (np.asarray(kind, np.int64) << GRAM_BITS).view(np.uint64)
    return mix64(grams.view(np.uint64) ^ tags ^ language.view(np.uint64))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return (language, gram, count) for the highest order. Each task pre-aggregates its counts before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_to_index: dict[int, int] = {}
        keys, totals = np.empty(0, np.uint64), np.empty(0, np.int64)

        def emit_buffered_counts() -> Iterator[pa.RecordBatch]:
            language_indices, grams = np.divmod(keys.view(np.int64), 2**GRAM_BITS)
            table = pa.table(
                {
                    "language": np.array(list(language_to_index), np.int64)[
                        language_indices
                    ],
                    "gram": grams,
                    "count": totals,
                }
            )
            return table.to_batches(2**16)

        for batch in batches:
            languages = [
                language_to_index.setdefault(language, len(language_to_index))
                for language in batch["language"].to_pylist()
            ]
            tags = np.array(languages, np.uint64) << np.uint64(GRAM_BITS)
            for grams, bounds in iter_ngram_chunks(
                *flatten(batch["text"]), order, _COUNT_BATCH_SIZE
            ):
                grams |= np.repeat(tags, np.diff(bounds))
                grams.sort()
                run_offsets = run_bounds(grams)
                keys, totals = np.concatenate(
                    [keys, grams[run_offsets[:-1]]]
                ), np.concatenate([totals, np.diff(run_offsets)])
                sort_order = np.argsort(keys, kind="stable")
                run_offsets = run_bounds(keys[sort_order])
                keys, totals = keys[sort_order[run_offsets[:-1]]], np.diff(
                    np.cumsum(totals[sort_order])[run_offsets[1:] - 1], prepend=0
                )
                if len(keys) > _MAX_BUFFERED_PER_TASK:
                    yield from emit_buffered_counts()
                    keys, totals = keys[:0], totals[:0]
        yield from emit_buffered_counts()

    partial_counts = texts.mapInArrow(
        count_partition, "language bigint, gram bigint, count bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _gram_suffix(n_bytes: int) -> Column:
    return F.col("gram").bitwiseAND(ALPHABET_SIZE**n_bytes - 1)


def _add_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return (language, gram, count, n) for all orders. Below the highest order, count distinct preceding bytes."""
    levels = [counts.withColumn("n", F.lit(order))]
    for n in range(order - 1, 0, -1):
        levels.append(
            levels[-1]
            .groupBy("language", _gram_suffix(n).alias("gram"))
            .count()
            .withColumn("n", F.lit(n))
        )
    return reduce(DataFrame.union, levels)


def _apply_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight.

    `counted` holds the estimates from the full counts, and `less` the leave-one-out estimates.
    """
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = [F.lit(0.0)]
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        discount = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((discount > 0) & (discount < k), discount).otherwise(fallback)
        )
    discounts_by_order = stored(
        adjusted_counts.groupBy("language", "n").agg(
            F.array(*discounts).alias("discounts")
        )
    )

    def get_discount(count: Column) -> Column:
        return F.get("discounts", F.least(count, F.lit(3)).cast("int"))

    def estimate(held_out: int) -> Column:
        count = F.col("count") - held_out
        total = F.col("total") - held_out
        discount_mass = (
            F.col("freed") - get_discount(F.col("count")) + get_discount(count)
        )
        probability = F.coalesce(
            F.try_divide(count - get_discount(count), total), F.lit(0.0)
        )
        return F.struct(
            probability.alias("share"),
            F.coalesce(F.try_divide(discount_mass, total), F.lit(1.0)).alias("backoff"),
        )

    # Window partitions stay small: a context has at most one row per byte value.
    context_window = Window.partitionBy("language", "n", "context")
    count_bucket = F.least("count", F.lit(3))
    context_stats = {
        "total": F.sum("count").over(context_window),
        "freed": sum(
            F.col("discounts")[k] * F.count_if(count_bucket == k).over(context_window)
            for k in (1, 2, 3)
        ),
        "leads": F.col("gram") == F.min("gram").over(context_window),
    }
    with_context = adjusted_counts.withColumn("context", F.shiftright("gram", 8))
    with_stats = lookup_join(
        with_context, discounts_by_order, ["language", "n"]
    ).withColumns(context_stats)
    estimates = estimate(0).alias("counted"), estimate(1).alias("less")
    return with_stats.select(
        "language",
        "n",
        "gram",
        (F.col("count") == 1).alias("single"),
        "leads",
        *estimates,
    )


def _interpolate_probabilities(
    discounted: DataFrame, order: int, leave_one_out: bool
) -> DataFrame:
    """Interpolate across orders and return (language, kind, gram, value) for every n-gram and context."""
    # Holding out an n-gram's only occurrence also decrements the continuation count of the next lower order.
    lower_order_prob = F.when(F.col("single"), F.col("p_less")).otherwise(F.col("p"))
    interpolation = [
        (F.col("counted.share") + F.col("counted.backoff") * F.col("p")).alias("p"),
        (F.col("less.share") + F.col("less.backoff") * lower_order_prob).alias(
            "p_less"
        ),
    ]
    entries = discounted.filter("leads").select(
        "language", -F.col("n"), F.shiftright("gram", 8), "counted.backoff"
    )
    level = None
    for n in range(1, order + 1):
        ngrams = discounted.filter(F.col("n") == n).withColumn(
            "suffix", _gram_suffix(n - 1)
        )
        if level is None:
            joined = ngrams.withColumns(
                dict.fromkeys(["p", "p_less"], F.lit(1 / ALPHABET_SIZE))
            )
        else:
            joined = ngrams.join(
                level.withColumnRenamed("gram", "suffix"), ["language", "suffix"]
            )
        level = joined.select("language", "gram", *interpolation)
        prob_column = "p_less" if leave_one_out and n == order else "p"
        entries = entries.union(level.select("language", F.lit(n), "gram", prob_column))
    return (
        entries.toDF("language", "kind", "gram", "p")
        .withColumn("value", F.log("p").cast("float"))
        .drop("p")
    )


def _pack_model_shards(entries: DataFrame, ngram_count: int) -> DataFrame:
    """Partition entries into equal-width hash ranges and pack each into parallel arrays sorted by hash."""

    def hash_entries(language: pa.Array, grams: pa.Array, kind: pa.Array) -> pa.Array:
        return pa.array(
            hash_ngram_entries(
                language.to_numpy(), grams.to_numpy(), kind.to_numpy()
            ).view(np.int64)
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["hash"].to_numpy().view(np.uint64)
        sort_order = np.argsort(hashes)
        arrays = {
            "hashes": [hashes[sort_order].tobytes()],
            "values": [shard["value"].to_numpy()[sort_order].tobytes()],
        }
        return pa.table(
            {"shard": shard["shard"][:1], "entries": [len(sort_order)]} | arrays
        )

    hashed = entries.select(
        F.arrow_udf(hash_entries, "bigint")("language", "gram", "kind").alias("hash"),
        "value",
    )
    shard_id = F.shiftrightunsigned(
        "hash", 64 - max(1, (ngram_count // SHARD_ENTRIES).bit_length())
    )
    shards = hashed.withColumn("shard", shard_id).groupBy("shard")
    return shards.applyInArrow(
        pack_shard, "shard bigint, entries bigint, hashes binary, values binary"
    )
