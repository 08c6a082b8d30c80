from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendworth.llm import kneser_ney, perplexity
from sendworth.llm.perplexity import (
    SortedHashIndex,
    compute_log_likelihoods,
    compute_log_probabilities,
)
from sendworth.llm.quality import evaluate_quality
from sendworth.llm.queries import quality_verdicts, read_corpus
from sendworth.llm.text_stats import STATISTICS
from tests.helpers import sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)

TRAINING_DOCS = [(n, generate_prose(n, 60), "en") for n in range(12)] + [
    (20, "ab", "de"),
    (21, "", "de"),
    (22, "ü é ü", None),
]
HELD_OUT_DOCS = [
    (30, generate_prose(99, 50), "en"),
    (31, "Zq😀 9", "en"),
    (32, "abba", "de"),
    (33, "ab", "fr"),
    (34, None, "en"),
]


class ReferenceKneserNeyModel:
    """Dictionary-based, byte-level interpolated modified Kneser-Ney model for a single language."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order, self.counts = order, {
            order: Counter(ngram for text in texts for ngram in self.grams(text, order))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = defaultdict(list)
        self.discounts = {}
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
            self.discounts[n] = [
                0,
                *(self.discount(Counter(counts.values()), k) for k in (1, 2, 3)),
            ]

    @staticmethod
    def grams(text: str | None, order: int) -> list[bytes]:
        return brute_force.windows(b"\xff" * (order - 1) + (text or "").encode(), order)

    @staticmethod
    def discount(count_freqs: Counter, count: int) -> float:
        if count_freqs[count] and count_freqs[1] + count_freqs[2]:
            estimate = (
                count
                - (count + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[count + 1]
                / count_freqs[count]
            )
            if 0 < estimate < count:
                return estimate
        return count / 2

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        successor_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(successor_counts)

    def log_likelihood(self, text: str | None) -> float:
        return sum(
            math.log(self.probability(ngram)) for ngram in self.grams(text, self.order)
        )


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(documents(spark, TRAINING_DOCS))


def test_broadcast_and_join_scores_match_reference_model(spark, model, monkeypatch):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 1_000)
    docs_df = documents(spark, TRAINING_DOCS + HELD_OUT_DOCS)
    score_dfs = (
        compute_log_likelihoods(docs_df, model, broadcast_limit)
        for broadcast_limit in (10**6, 0)
    )
    broadcast_scores, join_scores = (
        sorted_rows(df.select("id", "log_likelihood")) for df in score_dfs
    )
    expected = {
        doc_id: ReferenceKneserNeyModel(
            [row[1] for row in TRAINING_DOCS if row[2] == lang], 5
        ).log_likelihood(text)
        for doc_id, text, lang in TRAINING_DOCS + HELD_OUT_DOCS
    }
    assert dict(broadcast_scores) == pytest.approx(expected, rel=1e-5)
    assert join_scores == broadcast_scores


@pytest.mark.parametrize("context", [b"\xff\xff\xff\xff", b" tan", b"zzka", b"????"])
def test_model_hashes_are_sorted_and_probabilities_sum_to_one(spark, model, context):
    shards = model.orderBy("shard").collect()
    hashes = np.frombuffer(b"".join(shard.hashes for shard in shards), np.uint64)
    index = SortedHashIndex(
        hashes, np.frombuffer(b"".join(shard["values"] for shard in shards), np.float32)
    )
    language_key = (
        documents(spark, TRAINING_DOCS[:1]).select(kneser_ney.language_key()).first()[0]
    )
    ngrams = np.arange(256, dtype=np.uint64) + np.uint64(
        int.from_bytes(context + b"\0", "big")
    )
    assert (hashes[:-1] < hashes[1:]).all()
    assert np.exp(
        compute_log_probabilities(index, np.full(256, language_key), ngrams, 5)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_ngrams_are_independent_of_chunk_size():
    texts = ["abcdefghijk", "", "é", "lmnopqrstuvwxyz", "xyz"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    expected = [
        int.from_bytes(ngram, "big")
        for text in texts
        for ngram in ReferenceKneserNeyModel.grams(text, 5)
    ]
    for chunk_size in (1, 3, 8, 100):
        assert [
            ngram
            for ngrams, _ in kneser_ney.iter_ngram_chunks(data, offsets, 5, chunk_size)
            for ngram in ngrams
        ] == expected


def test_edge_case_rows_get_exact_statistics_and_quality_flags(spark):
    scored_rows = evaluate_quality(
        with_colliding_columns(documents(spark, EDGE_CASE_TEXTS))
    ).collect()
    assert sorted_rows([(row.doc_id, row.text) for row in scored_rows]) == sorted_rows(
        EDGE_CASE_TEXTS
    )
    for row in scored_rows:
        assert tuple(
            row[name] for name in STATISTICS
        ) == brute_force.compute_text_statistics(row.text)
        assert row.base_failed is (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept is (not row.base_failed and row.band == "inside")
        assert (row.band is None) == (row.byte_perplexity is None) == (row.n_words == 0)
    assert_extra_columns_preserved(scored_rows, ["kept", "band"])


def test_perplexity_band_is_per_language_and_retains_duplicates(spark):
    rng = random.Random(1)

    def generate_noise() -> str:
        return " ".join(
            "".join(rng.choices("bcdfghjqwxz0123456789", k=6)) for _ in range(200)
        )

    low_perplexity_text = " ".join(rng.choices(["ka", "lo", "mi", "re"], k=200))
    rows = [(n, generate_prose(max(n, 40), 200), "en") for n in range(100)] + [
        (n, generate_noise(), "code") for n in range(100, 130)
    ]
    scored_df = evaluate_quality(
        documents(
            spark,
            [*rows, (200, generate_noise(), "en"), (201, low_perplexity_text, "en")],
        )
    )
    assert sorted_rows(
        scored_df.filter(~F.col("kept")).select("doc_id", "band", "base_failed")
    ) == [
        (200, "high", False),
        (201, "low", False),
    ]


def test_rejects_delimited_word_lists_even_when_in_training_data(spark):
    word_lists = [
        (n, " | ".join(generate_prose(n, 100).split()), "en") for n in range(100, 110)
    ]
    rows = [
        *((n, generate_prose(n, 200), "en") for n in range(100)),
        *word_lists,
        (110, "| - |", "en"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter(~F.col("kept"))
    assert sorted_rows(rejected_df.select("doc_id", "band")) == [
        (n, "high") for n in range(100, 111)
    ]


def test_quality_verdicts_match_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
