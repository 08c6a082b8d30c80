"""Remove all occurrences of long repeated byte strings, found in merged Burrows-Wheeler transforms.

A single merge over the whole corpus would need one shuffle per symbol of depth. Instead, passages are partitioned by
anchor, so identical strings always land in the same small merge. Each merge transforms a few shards of passages,
interleaves them, and derives the repeated intervals from the longest common prefix (LCP) array. Identical passages are
deduplicated and carry a weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.llm import burrows_wheeler
from sendworth.llm.anchors import find_shared_runs, rank_occurrences
from sendworth.llm.arrays import (
    sizes_to_bounds,
    merge_spans,
    parent_indices,
    to_span_lists,
    segment_sums,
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
from sendworth.operators.joins import lookup_join
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import release

MIN_BYTES = 200
SHARD_BYTES = 2**15 - 2**12
SHARDS_PER_MERGE = 6
CROWDED_ABOVE = 256

_PASSAGE = ["anchor", "digest"]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowded_above: int = CROWDED_ABOVE
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs elsewhere, in any row.

    Adds `spans` (the removed ranges as zero-based, half-open UTF-8 offsets), `kept_bytes`, and `kept_text`, which is
    `kept_bytes` without any partially removed characters. Matches are found in the original input, and may overlap but
    never cross documents. `crowded_above` is the skew threshold: it limits the passages per anchor in a merge and does
    not affect the result.

    A null or empty text yields empty output and no spans. Texts of any length are processed as short passages.
    Duplicate rows count as repeats of each other, regardless of id. Empty input gives empty output.
    """
    texts = docs.select(
        *identity_columns(), F.lit(1).alias("weight"), encode_utf8().alias("text")
    )
    anchor_lengths = sorted(
        {max(1, min_bytes // 6), max(1, min_bytes * 2 // 3), min_bytes}
    )
    spans = _find_repeated_spans(texts, min_bytes, anchor_lengths, crowded_above)

    def remove_spans(texts: pa.Array, start_spans: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(
            texts.to_pylist(), merge_spans(start_spans, min_bytes - 1).to_pylist()
        ):
            bounds = [0, *(bound for span in removed for bound in span.values()), None]
            segments = (
                [text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])]
                if removed
                else None
            )
            rows.append(
                (
                    removed,
                    segments and b"".join(segments),
                    segments and "".join(_decode_utf8_pieces(segments)),
                )
            )
        return pa.array(
            rows,
            pa.struct(
                {
                    "spans": start_spans.type,
                    "kept_bytes": pa.binary(),
                    "kept_text": pa.string(),
                }
            ),
        )

    # Most texts have no repeats; these stay in the JVM instead of being sent to the UDF.
    remove_spans_udf = F.arrow_udf(
        remove_spans,
        f"struct<spans: {SPANS_TYPE}, kept_bytes: binary, kept_text: string>",
    )
    result = expand_struct(
        join_results(docs, spans),
        remove_spans_udf(F.when(F.isnotnull("spans"), encode_utf8()), "spans"),
    )
    defaults = {"kept_bytes": encode_utf8(), "kept_text": encode_utf8().cast("string")}
    return result.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def find_repeated_starts(
    passages: Sequence[bytes], weights: Sequence[int], min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the position ranges where a repeated substring of `min_bytes` starts, as (passage, start, stop).

    Adjacent passages are the most similar, so they are assigned to shards round-robin to speed up suffix sorting.
    """
    sizes = np.array([len(passage) + 1 for passage in passages])
    n_shards = min(len(passages), max(2, -(-int(sizes.sum()) // SHARD_BYTES)))
    shard_order = np.argsort(np.arange(len(passages)) % n_shards, kind="stable")
    transforms, suffix_arrays = zip(
        *(
            burrows_wheeler.transform(passages[shard::n_shards])
            for shard in range(n_shards)
        )
    )
    interleave, lcp = burrows_wheeler.merge(transforms, min_bytes)

    offsets = sizes_to_bounds([len(shard) for shard in suffix_arrays])
    bounds = sizes_to_bounds(sizes[shard_order])
    positions = np.concatenate(
        [shard + offset for shard, offset in zip(suffix_arrays, offsets)]
    )[interleave]
    passage_ids = parent_indices(bounds)
    long_enough = bounds[1:][passage_ids] - np.arange(len(passage_ids)) > min_bytes
    occurrences = np.asarray(weights)[shard_order][passage_ids] * long_enough
    intervals = np.append(np.flatnonzero(lcp < min_bytes), len(lcp))
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions] = np.repeat(
        segment_sums(occurrences[positions], intervals) > 1, np.diff(intervals)
    )

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    return (
        shard_order[passage_ids[starts]],
        starts - bounds[passage_ids[starts]],
        stops - bounds[passage_ids[starts]],
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_lengths: Sequence[int], crowded_above: int
) -> DataFrame:
    """Find the position ranges where repeated substrings start in (id, variant, weight, text) rows.

    Returns materialized (id, variant, spans). A common line anchors many distinct passages, which causes skew. Those
    passages are processed recursively as a separate corpus with longer anchors. The longest anchor is the substring
    itself, which belongs to only one distinct passage.
    """
    passages = _extract_passages(texts, min_bytes, anchor_lengths[0])
    capped_weight = F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight")
    unique_passages = stored(
        passages.groupBy(*_PASSAGE, "text").agg(
            capped_weight, F.max("turn").alias("last_turn")
        )
    )
    hot_anchors = stored(
        unique_passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > crowded_above)
        .select("anchor")
    )
    if len(anchor_lengths) == 1 or hot_anchors.isEmpty():
        parts = [stored(_find_passage_spans(unique_passages, min_bytes))]
    else:
        hot_passages = lookup_join(
            unique_passages, hot_anchors, ["anchor"], "semi"
        ).withColumnsRenamed(dict(zip(_PASSAGE, IDENTITY_COLUMNS)))
        parts = [
            stored(
                _find_passage_spans(
                    lookup_join(unique_passages, hot_anchors, ["anchor"], "anti"),
                    min_bytes,
                )
            ),
            _find_repeated_spans(
                hot_passages, min_bytes, anchor_lengths[1:], crowded_above
            ),
        ]
    passage_spans = parts[0].union(parts[1]) if parts[1:] else parts[0]
    exploded = _propagate_spans_to_copies(
        passage_spans, unique_passages, passages
    ).select(*IDENTITY_COLUMNS, "offset", F.inline("spans"))
    span = F.struct(
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "stop"))
    )
    doc_spans = exploded.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(span).alias("spans")
    )
    spans = stored(
        doc_spans.withColumn(
            "spans", F.arrow_udf(_merge_span_arrays, SPANS_TYPE)("spans")
        )
    )
    release(passages, unique_passages, hot_anchors, *parts)
    return spans


def _propagate_spans_to_copies(
    passage_spans: DataFrame, unique_passages: DataFrame, passages: DataFrame
) -> DataFrame:
    """Join the spans found in each distinct passage back to all of its copies.

    The join is salted by `turn`, with the spans replicated once per salt value. Each value has at most one copy per
    batch, so a heavily duplicated passage is spread over many tasks, and no passage has more salt values than copies.
    """
    with_max_salt = passage_spans.join(
        unique_passages.select(*_PASSAGE, "last_turn"), _PASSAGE
    )
    salted_spans = with_max_salt.select(
        *_PASSAGE, "spans", F.explode(F.sequence(F.lit(0), "last_turn")).alias("turn")
    )
    return passages.drop("text").join(salted_spans, [*_PASSAGE, "turn"])


def _extract_passages(texts: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    """Extract and materialize a passage, with offset and `digest`, for each run of windows sharing a recurring anchor.

    `turn` is a zero-based index over identical passages within a batch, used as a join salt.
    """

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_texts, rows, runs = (
                batch["text"].to_pylist(),
                batch["runs"].value_parent_indices(),
                batch["runs"].flatten(),
            )
            for chunk_start in range(0, len(rows), 2**14):
                chunk_rows, (starts, window_counts, anchors) = (
                    rows.slice(chunk_start, 2**14),
                    runs.slice(chunk_start, 2**14).flatten(),
                )
                locations = zip(
                    chunk_rows.to_pylist(),
                    starts.to_pylist(),
                    window_counts.to_pylist(),
                )
                passage_texts = [
                    full_texts[row][begin : begin + count + min_bytes - 1]
                    for row, begin, count in locations
                ]
                passage_texts = pa.array(passage_texts, pa.binary())
                salts, _ = rank_occurrences(
                    passage_texts.dictionary_encode().indices.to_numpy()
                )
                doc_columns = {
                    name: batch[name].take(chunk_rows)
                    for name in [*IDENTITY_COLUMNS, "weight"]
                }
                yield pa.record_batch(
                    doc_columns
                    | {
                        "offset": starts,
                        "anchor": anchors,
                        "text": passage_texts,
                        "turn": salts,
                    }
                )

    runs = stored(find_shared_runs(texts, min_bytes, anchor))
    schema = "id bigint, variant bigint, weight int, offset int, anchor bigint, text binary, turn int"
    extracted = texts.join(runs, IDENTITY_COLUMNS).mapInArrow(slice_passages, schema)
    passages = stored(extracted.withColumn("digest", F.xxhash64("text")))
    release(runs)
    return passages


def _find_passage_spans(unique_passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (anchor, digest, spans) for each passage in which a repeated substring starts."""

    def find_group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _batch_by_anchor(batches):
            anchors, digests, texts, weights = zip(*group)
            passage_ids, starts, stops = find_repeated_starts(texts, weights, min_bytes)
            order = np.argsort(passage_ids, kind="stable")
            matched_ids, counts = np.unique(passage_ids, return_counts=True)
            keys = {
                "anchor": np.array(anchors)[matched_ids],
                "digest": np.array(digests)[matched_ids],
            }
            yield pa.record_batch(
                keys
                | {
                    "spans": to_span_lists(
                        starts[order], stops[order], sizes_to_bounds(counts)
                    )
                }
            )

    # Merging costs far more than reading, so set an explicit partition count to stop AQE from coalescing by size.
    n_partitions = get_shuffle_partitions(unique_passages.sparkSession)
    partitioned = (
        unique_passages.select(*_PASSAGE, "text", "weight")
        .repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        find_group_spans, f"anchor bigint, digest bigint, spans {SPANS_TYPE}"
    )


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, int, bytes, int]]]:
    """Batch passages sorted by anchor into groups sized for about one merge, never splitting an anchor."""
    group, group_bytes = [], 0
    for batch in batches:
        for anchor, digest, text, weight in zip(*batch.to_pydict().values()):
            if group_bytes >= SHARD_BYTES * SHARDS_PER_MERGE and anchor != group[-1][0]:
                yield group
                group, group_bytes = [], 0
            group.append((anchor, digest, text, weight))
            group_bytes += len(text)
    if group:
        yield group


def _merge_span_arrays(spans: pa.Array) -> pa.Array:
    return merge_spans(spans)


def _decode_utf8_pieces(pieces: Sequence[bytes]) -> Iterator[str]:
    return (piece.decode(errors="ignore") for piece in pieces)
