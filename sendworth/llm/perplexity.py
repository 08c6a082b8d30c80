"""Score full texts with a `kneser_ney` model of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.llm.arrays import (
    distinct,
    find_words,
    flatten,
    segment_sums,
    iter_text_slices,
)
from sendworth.llm.frames import IDENTITY_COLUMNS, identity_columns, stored, encode_utf8
from sendworth.llm.kneser_ney import (
    ALPHABET_SIZE,
    GRAM_BITS,
    hash_ngram_entries,
    iter_ngram_chunks,
    language_key,
)
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import release

# 72 MB at 12 bytes per entry.
BROADCAST_ENTRIES = 6_000_000
BLOCK_BYTES = 2**25
# Blocks are scored in this many passes, so only a fraction of the texts is on executor disks at a time.
WAVES = 4

_SCORES = """id bigint, variant bigint, language bigint, n_bytes bigint, n_words bigint, n_terms bigint,
    log_likelihood double"""
# True for ASCII letters and digits, and for all bytes of non-ASCII characters.
_MAKES_TERM = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(ALPHABET_SIZE)]
)
_SCORED_AT_ONCE = 2**16
_LISTED_AT_ONCE = 2**21
# Log probabilities are summed in fixed point at this resolution, so results do not depend on batching.
_RESOLUTION = 2.0**-24


class SortedHashIndex:
    """Lookup table keyed by sorted 64-bit hashes. Hashes are uniform, so their leading bits locate the first probe."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._values = np.append(values, np.float32("nan"))
        slot_counts = np.diff((self._hashes >> self._shift).view(np.int64), prepend=-1)
        self._starts = np.repeat(
            np.arange(len(self._hashes), dtype=np.int32), slot_counts
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or NaN if it is missing."""
        positions = self._starts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        mismatched = np.flatnonzero(self._hashes.take(positions) != keys)
        probing = mismatched
        while len(
            probing := probing[self._hashes.take(positions[probing]) < keys[probing]]
        ):
            positions[probing] += 1
        positions[
            mismatched[self._hashes.take(positions[mismatched]) != keys[mismatched]]
        ] = -1
        return self._values.take(positions)


def compute_log_likelihoods(
    docs: DataFrame, model: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Score documents, returning one materialized row per distinct id, text and language.

    The columns are (id, variant, language, n_bytes, n_words, n_terms, log_likelihood). Terms are words that contain
    more than ASCII punctuation. Languages missing from the model use a uniform byte distribution.

    A model with at most `broadcast_entries` entries is broadcast. For larger models, each block of texts fetches the
    entries it needs with a join. Both strategies give identical results.
    """
    n_entries, order = model.agg(F.sum("entries"), F.max("order")).first()
    texts = docs.select(
        *identity_columns("lang"),
        language_key().alias("language"),
        encode_utf8().alias("text"),
    )
    score_fn = (
        _score_by_broadcast if (n_entries or 0) <= broadcast_entries else _score_by_join
    )
    return score_fn(texts, model, order or 1)


def compute_log_probabilities(
    model: SortedHashIndex, language: np.ndarray, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return the natural log probability of each n-gram's last byte, backing off for unseen n-grams."""
    if order == 0 or not len(ngrams):
        return np.full(len(ngrams), -math.log(ALPHABET_SIZE), np.float32)
    log_probs = model.get(hash_ngram_entries(language, ngrams, order))
    unseen = np.flatnonzero(np.isnan(log_probs))
    language = language[unseen]
    ngrams = ngrams[unseen]
    backoff = np.nan_to_num(
        model.get(hash_ngram_entries(language, ngrams >> np.uint64(8), -order))
    )
    suffixes = ngrams % np.uint64(ALPHABET_SIZE ** (order - 1))
    log_probs[unseen] = backoff + compute_log_probabilities(
        model, language, suffixes, order - 1
    )
    return log_probs


def _score(texts: pa.RecordBatch, model: SortedHashIndex, order: int) -> pa.RecordBatch:
    languages = texts["language"].to_numpy()
    n_bytes, n_words, n_terms, log_likelihood = np.zeros((4, len(texts)), np.int64)
    for first_row, data, bounds in iter_text_slices(texts["text"]):
        rows = slice(first_row, first_row + len(bounds) - 1)
        starts, _, word_bounds = find_words(data, bounds)
        n_bytes[rows], n_words[rows] = np.diff(bounds), np.diff(word_bounds)
        n_terms[rows] = segment_sums(
            np.logical_or.reduceat(_MAKES_TERM.take(data), starts), word_bounds
        )
        for ngrams, chunk_bounds in iter_ngram_chunks(
            data, bounds, order, _SCORED_AT_ONCE
        ):
            log_probs = compute_log_probabilities(
                model, np.repeat(languages[rows], np.diff(chunk_bounds)), ngrams, order
            )
            log_likelihood[rows] += segment_sums(
                (log_probs / _RESOLUTION).astype(np.int64), chunk_bounds
            )
    metrics = {
        "n_bytes": n_bytes,
        "n_words": n_words,
        "n_terms": n_terms,
        "log_likelihood": log_likelihood * _RESOLUTION,
    }
    return pa.record_batch(
        {name: texts[name] for name in [*IDENTITY_COLUMNS, "language"]} | metrics
    )


def _score_by_broadcast(texts: DataFrame, model: DataFrame, order: int) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        _collect_model_arrays(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_index = SortedHashIndex(
            *map(np.frombuffer, broadcast_model.value, (np.uint64, np.float32))
        )
        return (_score(batch, model_index, order) for batch in batches)

    scores = stored(texts.mapInArrow(score_batches, _SCORES).distinct())
    broadcast_model.destroy()
    return scores


def _collect_model_arrays(model: DataFrame) -> list[bytes]:
    shards = sorted(model.select("shard", "hashes", "values").collect())
    return [b"".join(shard[name] for shard in shards) for name in ("hashes", "values")]


def _score_by_join(texts: DataFrame, model: DataFrame, order: int) -> DataFrame:
    def unpack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, values in zip(batch["hashes"], batch["values"]):
                columns = np.frombuffer(hashes.as_py(), np.int64), np.frombuffer(
                    values.as_py(), np.float32
                )
                yield pa.record_batch(list(columns), ["hash", "value"])

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        hashes = _get_required_hashes(
            block["language"].to_numpy(), block["text"].combine_chunks(), order
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(hashes)),
                "hash": hashes.view(np.int64),
            }
        )

    def score_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        hashes = block_entries["hash"].to_numpy().view(np.uint64)
        sort_order = np.argsort(hashes)
        model_index = SortedHashIndex(
            hashes[sort_order], block_entries["value"].to_numpy()[sort_order]
        )
        return pa.Table.from_batches(
            [_score(batch, model_index, order) for batch in block.to_batches()]
        )

    n_blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    bucketed = texts.withColumn(
        "block", F.pmod(F.xxhash64(*IDENTITY_COLUMNS), F.lit(n_blocks))
    )
    entries = stored(model.mapInArrow(unpack_entries, "hash bigint, value float"))
    wave_scores = []
    for wave in range(min(WAVES, n_blocks)):
        blocks = stored(bucketed.filter(F.col("block") % WAVES == wave).distinct())
        lookup_keys = stored(
            blocks.groupBy("block").applyInArrow(
                build_lookup_keys, "block bigint, hash bigint"
            )
        )
        block_entries = lookup_join(lookup_keys, entries, ["hash"], "inner")
        wave_scores.append(
            stored(
                blocks.groupBy("block")
                .cogroup(block_entries.groupBy("block"))
                .applyInArrow(score_block, _SCORES)
            )
        )
        release(blocks, lookup_keys)
    scores = stored(reduce(DataFrame.union, wave_scores))
    release(entries, *wave_scores)
    return scores


def _get_required_hashes(
    languages: np.ndarray, texts: pa.Array, order: int
) -> np.ndarray:
    """Return every hash that scoring `texts` may look up: their distinct n-grams, with all suffixes and contexts."""
    unique_languages, language_indices = np.unique(languages, return_inverse=True)
    language_tags = language_indices.astype(np.uint64) << np.uint64(GRAM_BITS)
    seen = np.empty(0, np.uint64)
    for ngrams, chunk_bounds in iter_ngram_chunks(
        *flatten(texts), order, _LISTED_AT_ONCE
    ):
        seen = distinct(
            np.concatenate(
                [seen, ngrams | np.repeat(language_tags, np.diff(chunk_bounds))]
            )
        )
    language = unique_languages[seen >> np.uint64(GRAM_BITS)]
    hashes = []
    for n in range(1, order + 1):
        ngrams = seen & np.uint64(ALPHABET_SIZE**n - 1)
        hashes += map(
            distinct,
            (
                hash_ngram_entries(language, ngrams, n),
                hash_ngram_entries(language, ngrams >> np.uint64(8), -n),
            ),
        )
    return np.concatenate(hashes)
