"""Remove later occurrences of repeated word sequences by relative Lempel-Ziv parsing.

A document's reference is all preceding text: documents with smaller ids, plus its own prefix. Candidate duplicate text
is split into blocks, and every window of every block is indexed. Each block is then greedily factorized against the
reference blocks that the index returns for its windows; no other block could add a factor of the minimum length.
Hashes are only used to select reference blocks. Factors are found by comparing the actual words.

The parse follows Kuruppu et al., "Relative Lempel-Ziv Compression of Genomes" (SPIRE 2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm.anchors import find_shared_runs
from sendworth.llm.arrays import (
    find_words,
    hash_windows,
    hash_words,
    merge_spans,
    opens_run,
    parent_indices,
    iter_text_slices,
    window_starts,
)
from sendworth.llm.frames import (
    IDENTITY_COLUMNS,
    SPANS_TYPE,
    join_results,
    identity_columns,
    stored,
    encode_utf8,
    expand_struct,
)
from sendworth.sources.scratch import release

MIN_WORDS = 20
BLOCK_WINDOWS = 256


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in the corpus.

    Adds `spans` (the removed ranges as zero-based, half-open word offsets), `n_words`, `n_removed` and `kept_text`,
    which preserves the whitespace between remaining words. Windows are matched against the input, before any removal.

    A null or empty text has no words and an empty `kept_text`. Texts of any length are parsed block by block.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and all get its result. Empty input returns an empty result.
    """
    texts = docs.select(
        *identity_columns(), F.lit(1).alias("weight"), encode_utf8().alias("text")
    )
    blocks = _build_candidate_blocks(texts, min_words, block_windows)
    links = stored(_build_reference_links(blocks, min_words))
    spans = stored(_find_duplicate_spans(blocks, links, min_words))
    release(blocks, links)
    result_schema = f"struct<spans: {SPANS_TYPE}, n_words: bigint, n_removed: bigint, kept_text: binary>"
    deduplicated = expand_struct(
        join_results(docs, spans),
        F.arrow_udf(_remove_word_spans, result_schema)(encode_utf8(), "spans"),
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def find_long_factors(
    words: list[bytes], references: Sequence[list[bytes]], min_words: int
) -> list[tuple[int, int]]:
    """Return (start, stop) for each factor of at least `min_words` words in a greedy parse of `words`.

    A factor is the longest match in a reference or at an earlier position in `words`. A repeated window can
    straddle the end of a factor, where a standard parse would miss it. So when no long factor follows, the windows
    crossing the boundary are checked in reverse order, and parsing resumes from the first match.
    """
    index = defaultdict(list)
    for source in (*references, words):
        for offset, window in enumerate(
            zip(*(source[shift:] for shift in range(min_words)))
        ):
            index[window].append((source, offset))

    def find_factor_at(start: int) -> tuple[int, int] | None:
        longest = 0
        for source, offset in index.get(tuple(words[start : start + min_words]), ()):
            if source is words and offset >= start or start + longest == len(words):
                break
            length = min_words
            max_length = min(len(words) - start, len(source) - offset)
            while (
                length < max_length and words[start + length] == source[offset + length]
            ):
                length += 1
            longest = max(longest, length)
        return (start, start + longest) if longest else None

    factors, position = [], 0
    while position + min_words <= len(words):
        factor = find_factor_at(position)
        while factor:
            factors.append(factor)
            position = factor[1]
            factor = next(
                filter(
                    None, map(find_factor_at, range(position, position - min_words, -1))
                ),
                None,
            )
        position += 1
    return factors


def _build_candidate_blocks(
    texts: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Materialize candidate duplicate spans as blocks numbered in corpus order. Each window belongs to one block."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows, starts, blocks = [], [], []
            for row, (text, spans) in enumerate(
                zip(batch["text"], merge_spans(batch["spans"]))
            ):
                words = text.as_py().split()
                for span in spans.as_py():
                    for start in range(span["start"], span["stop"], block_windows):
                        stop = min(start + block_windows, span["stop"]) + min_words - 1
                        rows.append(row)
                        starts.append(start)
                        blocks.append(b" ".join(words[start:stop]))
            yield pa.record_batch(
                {key: batch[key].take(rows) for key in IDENTITY_COLUMNS}
                | {"start": starts, "words": blocks}
            )

    runs = stored(
        find_shared_runs(
            texts, min_words, anchor=max(1, min_words * 2 // 5), by_word=True
        )
    )
    spans = F.transform(
        "runs",
        lambda run: F.struct(
            run.start.alias("start"), (run.start + run.windows).alias("stop")
        ),
    )
    candidates = texts.join(
        runs.select(*IDENTITY_COLUMNS, spans.alias("spans")), IDENTITY_COLUMNS
    )
    unordered = stored(
        candidates.mapInArrow(
            split_into_blocks, "id bigint, variant bigint, start bigint, words binary"
        )
    )
    ordered = unordered.distinct().orderBy(*IDENTITY_COLUMNS, "start")
    blocks = stored(ordered.withColumn("block", F.monotonically_increasing_id()))
    release(runs, unordered)
    return blocks


def _build_reference_links(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return (block, reference) pairs linking each repeated window to a block with an earlier occurrence.

    Each window links to its previous occurrence rather than the first. This avoids skew: however often a passage
    repeats, a block is referenced by at most two blocks per window.
    """

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for row_offset, data, bounds in iter_text_slices(batch["words"], 2**22):
                words, word_bounds = hash_words(data, bounds)
                starts, window_bounds = window_starts(word_bounds, min_words)
                window = hash_windows(words, min_words)[starts]
                block = block_ids[row_offset + parent_indices(window_bounds)]
                sort_order = np.lexsort((block, window))
                window = window[sort_order].view(np.int64)
                block = block[sort_order]
                local_predecessor = pa.array(np.roll(block, 1), mask=opens_run(window))
                yield pa.record_batch(
                    {"window": window, "block": block, "nearby": local_predecessor}
                )

    entries = blocks.select("block", "words").mapInArrow(
        index_windows, "window bigint, block bigint, nearby bigint"
    )
    # An occurrence whose predecessor is in the same slice need not be shuffled to the same partition as the others.
    partition_key = F.when(F.isnull("nearby"), F.col("window")).otherwise(
        F.xxhash64("block", "nearby")
    )
    previous_block = F.lag("block").over(Window.partitionBy("window").orderBy("block"))
    links = entries.withColumn("window", partition_key).select(
        "block", F.coalesce("nearby", previous_block).alias("reference")
    )
    return links.dropna().distinct()


def _find_duplicate_spans(
    blocks: DataFrame, links: DataFrame, min_words: int
) -> DataFrame:
    """Parse each block against its references and collect the long factors as spans per document."""

    def parse_blocks(targets: pa.Array, references: pa.Array) -> pa.Array:
        factors = [
            find_long_factors(
                target.as_py().split(),
                [block.split() for block in reference_blocks.as_py()],
                min_words,
            )
            for target, reference_blocks in zip(targets, references)
        ]
        return pa.array(
            factors, pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        )

    links_with_words = links.join(
        blocks.select(F.col("block").alias("reference"), "words"), "reference"
    )
    reference_words = F.when(F.col("reference") != F.col("block"), F.col("words"))
    targets = blocks.join(
        links_with_words.groupBy("block").agg(
            F.collect_list(reference_words).alias("references")
        ),
        "block",
    )
    parsed = F.arrow_udf(parse_blocks, SPANS_TYPE)("words", "references")
    factors = targets.select(*IDENTITY_COLUMNS, "start", F.explode(parsed).alias("at"))
    span = F.struct(
        *(
            (F.col("start") + F.col("at")[field]).alias(field)
            for field in ("start", "stop")
        )
    )
    return factors.groupBy(*IDENTITY_COLUMNS).agg(F.collect_list(span).alias("spans"))


def _remove_word_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Remove each span in `found` with its trailing whitespace, or its leading whitespace if it ends the text."""
    spans = merge_spans(found).to_pylist()
    n_words = []
    cleaned_texts = []
    for row_offset, data, bounds in iter_text_slices(texts):
        starts, stops, word_bounds = find_words(data, bounds)
        for row, (word_start, word_stop) in enumerate(
            zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist())
        ):
            keep_offsets = [bounds[row]]
            for span in spans[row_offset + row]:
                start = word_start + span["start"]
                stop = word_start + span["stop"]
                if stop < word_stop:
                    keep_offsets += [starts[start], starts[stop]]
                else:
                    keep_offsets += [
                        stops[start - 1] if start > word_start else bounds[row],
                        bounds[row + 1],
                    ]
            keep_offsets.append(bounds[row + 1])
            cleaned_texts.append(
                b"".join(
                    data[begin:end]
                    for begin, end in zip(keep_offsets[::2], keep_offsets[1::2])
                )
            )
            n_words.append(word_stop - word_start)
    n_removed = [
        sum(span["stop"] - span["start"] for span in row_spans) for row_spans in spans
    ]
    columns = zip(
        (spans, n_words, n_removed, cleaned_texts),
        (found.type, pa.int64(), pa.int64(), texts.type),
    )
    names = ["spans", "n_words", "n_removed", "kept_text"]
    return pa.StructArray.from_arrays(
        [pa.array(values, dtype) for values, dtype in columns], names
    )
