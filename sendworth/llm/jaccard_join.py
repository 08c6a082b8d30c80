"""An exact Jaccard self-join on word shingles, by dual traversal of signature trees.

A single tree over a corpus would have saturated bitmaps in all upper levels, so the sets are first partitioned into
trees of bounded size, using filters with no false negatives:

1. Identical sets are deduplicated.
2. Sets that share too few prefix shingles with any other set are pruned (the extended prefix filter of
   Wang et al., "Can We Beat the Prefix Filtering?", SIGMOD 2012).
3. The rarest shingles of each remaining set are its join keys; linked sets share at least one. Sets are assigned to
   tree groups (the `grove` column) by key, and the trees of two groups are compared if the groups share a key.

Every link is found in exactly one traversal, which returns link counts and a spanning forest instead of pairs.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm.arrays import (
    sizes_to_bounds,
    hash_windows,
    hash_words,
    mix64,
    opens_run,
    segment_sums,
    iter_text_slices,
)
from sendworth.llm.frames import (
    IDENTITY_COLUMNS,
    MAX_ID,
    join_results,
    identity_columns,
    stored,
    encode_utf8,
)
from sendworth.llm.signature_tree import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from sendworth.operators.components import connected_components
from sendworth.operators.joins import lookup_join, salted_join
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_SETS_PER_TREE = 1024
# Each set counts as at least this many shingles toward tree capacity, which bounds both sets and shingles per tree.
_SET_ROOM = 256
# Extra prefix length beyond the standard prefix filter, as a fraction of set size. Any value gives the same links;
# with this one, a set stays a candidate if about a third of its shingles occur elsewhere.
_PREFIX_MARGIN = Fraction(1, 8)

_DIGEST_COLUMNS = ["digest", "check"]


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    tree_sets: int = MAX_SETS_PER_TREE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are ASCII-lowercased before comparison, and a text shorter than one shingle becomes a single shingle. Adds
    `n_shingles`, `component_id` (the minimum `doc_id` in the connected component), `n_links` (the number of other rows
    linked directly) and `is_first`, true for the component's representative. `tree_sets` does not affect the result.

    Counting links requires comparing all distinct texts in a group pairwise. With `count_links=False`, `n_links` is
    omitted and sets in a large group that are already known to be connected are not compared. Components are the same.

    Texts that are null or have no words are never linked. Long texts are not truncated. Duplicate rows link to each
    other and get the same values; ties between different texts with the minimum id are broken by hash.
    `component_id` is null if a component has only null ids. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(*identity_columns(), encode_utf8().alias("text"))
    prefixes = stored(
        _shingle_texts(texts, shingle_words, ratio).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )
    sets = stored(
        prefixes.filter("size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(
            F.min(F.struct(*IDENTITY_COLUMNS, "set_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*_DIGEST_COLUMNS, "size", "copies", "first.*")
    )
    candidates = stored(_filter_candidates(prefixes, sets, ratio))
    members = stored(prefixes.select(*IDENTITY_COLUMNS, *_DIGEST_COLUMNS, "size"))
    release(prefixes)
    full_sets = stored(
        _shingle_texts(
            lookup_join(texts, candidates, IDENTITY_COLUMNS, "inner").dropDuplicates(
                IDENTITY_COLUMNS
            ),
            shingle_words,
        )
    )
    link_dfs = _find_links(full_sets, ratio, tree_sets, count_links)
    results = _build_results(members, sets, reduce(DataFrame.union, link_dfs))
    release(members, sets, candidates, full_sets, *link_dfs)
    return join_results(docs, results if count_links else results.drop("n_links"))


def shingle_sets(
    data: np.ndarray, bounds: np.ndarray, shingle_words: int
) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words, word_bounds = hash_words(
        np.frombuffer(data.tobytes().lower(), np.uint8), bounds
    )
    windows = hash_windows(words, shingle_words)
    sets = []
    for start, stop in zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist()):
        if stop - start >= shingle_words:
            shingles = np.sort(windows[start : stop - shingle_words + 1])
            sets.append(shingles[opens_run(shingles)])
        else:
            sets.append(hash_windows(words[start:stop], max(stop - start, 1)))
    return sets


def _ceil_fraction(
    size: np.ndarray | Column, fraction: Fraction
) -> np.ndarray | Column:
    """Return ceil(size * fraction) using integer arithmetic."""
    scaled = size * fraction.numerator + fraction.denominator - 1
    if isinstance(size, Column):
        return F.call_function("div", scaled, F.lit(fraction.denominator))
    return scaled // fraction.denominator


def _shingle_texts(
    texts: DataFrame, shingle_words: int, prefix_threshold: Fraction | None = None
) -> DataFrame:
    """Replace `text` with its set's size, 128-bit digest and `shingles` (only the prefix, given `prefix_threshold`)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, data, bounds in iter_text_slices(batch["text"]):
                sets = shingle_sets(data, bounds, shingle_words)
                sizes, flat = np.array(
                    [len(shingles) for shingles in sets]
                ), np.concatenate(sets)
                digests = [
                    segment_sums(hashes, sizes_to_bounds(sizes), np.uint64).view(
                        np.int64
                    )
                    for hashes in (flat, mix64(flat))
                ]
                output_sizes = sizes
                if prefix_threshold:
                    output_sizes = np.minimum(
                        sizes,
                        sizes
                        - _ceil_fraction(sizes, prefix_threshold)
                        + _ceil_fraction(sizes, _PREFIX_MARGIN),
                    )
                    flat = np.concatenate(
                        [
                            shingles[:count]
                            for shingles, count in zip(sets, output_sizes)
                        ]
                    )
                passthrough = batch.slice(row_offset, len(sets)).drop_columns(["text"])
                shingle_lists = pa.ListArray.from_arrays(
                    sizes_to_bounds(output_sizes), flat.view(np.int64)
                )
                columns = [*passthrough.columns, sizes, *digests, shingle_lists]
                yield pa.record_batch(
                    columns,
                    [*passthrough.column_names, "size", *_DIGEST_COLUMNS, "shingles"],
                )

    added_schema = "size bigint, digest bigint, check bigint, shingles array<bigint>"
    return texts.mapInArrow(
        shingle_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {added_schema}",
    )


def _filter_candidates(
    prefixes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets whose prefix shares enough shingles with other prefixes for a link to be possible.

    The first k common shingles of two linked sets lie in both prefixes, where k is the smaller set's margin. Shingles
    unique to one set are counted instead of shared ones, because they identify their set without a join.
    """
    duplicates = stored(prefixes.select("set_id").join(sets, "set_id", "anti"))
    entries = lookup_join(
        prefixes.select("set_id", "shingles"), duplicates, ["set_id"], "anti"
    )
    by_shingle = entries.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("n")
    )
    unshared_counts = shingle_counts.filter("n = 1").groupBy("set_id").count()
    size = F.col("size")
    min_overlap = _ceil_fraction(F.col("size"), threshold)
    shared_count = F.least(
        size, size - min_overlap + _ceil_fraction(size, _PREFIX_MARGIN)
    ) - F.coalesce("count", F.lit(0))
    candidates = sets.join(unshared_counts, "set_id", "left").filter(
        shared_count >= _ceil_fraction(min_overlap, _PREFIX_MARGIN)
    )
    return candidates.select(*IDENTITY_COLUMNS, "set_id", "copies")


def _build_join_keys(full_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize (set_id, size, key) for each set's shared shingles.

    The most frequent ones are excluded, since they alone cannot reach the threshold.
    """
    entries = full_sets.select("set_id", F.explode("shingles").alias("key"))
    counts = stored(entries.groupBy("key").count().filter("count > 1"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), "key")
    )
    shared = salted_join(entries, counts, ["key"], "inner")
    ranked = shared.withColumn("place", frequency_rank).join(
        full_sets.select("set_id", "size"), "set_id"
    )
    keys = stored(
        ranked.filter(
            F.col("place") >= _ceil_fraction(F.col("size"), threshold)
        ).select("set_id", "size", "key")
    )
    release(counts)
    return keys


def _find_links(
    full_sets: DataFrame, threshold: Fraction, tree_sets: int, count_links: bool
) -> list[DataFrame]:
    """Return the materialized `_traverse_tree_pairs` results that together connect all linked sets."""
    keys = _build_join_keys(full_sets, threshold)
    leaders = stored(keys.groupBy("key").agg(F.min("set_id").alias("leader")))
    keys_with_leader = salted_join(keys, leaders, ["key"], "inner")
    effective_size = F.greatest(F.max("size"), F.lit(_SET_ROOM))
    members = stored(
        keys_with_leader.groupBy("set_id").agg(
            F.min("leader").alias("leader"), effective_size.alias("room")
        )
    )
    group_assignments = _assign_tree_groups(
        members.withColumn("joined", F.lit(None).cast("bigint")), tree_sets
    )
    link_dfs = []

    large_group_sets = group_assignments.filter("trees > 2")
    if not count_links and not large_group_sets.isEmpty():
        # Two independent hash partitionings overlap enough that within-tree links connect nearly all of a group.
        tree_assignments = large_group_sets.select(
            "set_id",
            F.explode(F.array(_tree_id(deal=1), _tree_id(deal=2))).alias("tree"),
        )
        link_dfs.append(
            _traverse_tree_pairs(
                full_sets,
                tree_assignments.withColumn("other", F.col("tree")),
                threshold,
            )
        )
        roots = connected_components(link_dfs[0].select("set_id", "root")).toDF(
            "set_id", "joined"
        )
        large_components = (
            roots.groupBy("joined").count().filter(F.col("count") >= tree_sets)
        )
        group_assignments = _assign_tree_groups(
            stored(
                members.join(
                    lookup_join(roots, large_components, ["joined"], "semi"),
                    "set_id",
                    "left",
                )
            ),
            tree_sets,
        )

    link_dfs.append(
        _traverse_tree_pairs(
            full_sets, _candidate_tree_pairs(keys, group_assignments), threshold
        )
    )
    release(keys, leaders, members)
    return link_dfs


def _assign_tree_groups(members: DataFrame, tree_sets: int) -> DataFrame:
    """Add each set's tree group (`grove`) and the number of `trees` that group needs.

    Sets are grouped by `leader`, the minimum id among sets sharing one of their keys. Sets already in a large
    component (`joined`) are grouped separately.
    """
    with_group = members.withColumn("grove", F.xxhash64("leader", "joined"))
    tree_counts = with_group.groupBy("grove").agg(
        F.ceil(F.sum("room") / (tree_sets * _SET_ROOM)).alias("trees")
    )
    return lookup_join(with_group, tree_counts, ["grove"])


def _tree_id(deal: int = 0, number: Column | None = None) -> Column:
    """Return the id of tree `number` in the group, defaulting to the tree the set hashes to with seed `deal`."""
    bucket = F.pmod(F.xxhash64("set_id", F.lit(deal)), "trees")
    return F.xxhash64("grove", F.lit(deal), bucket if number is None else number)


def _candidate_tree_pairs(keys: DataFrame, group_assignments: DataFrame) -> DataFrame:
    """Return (set_id, tree, other), pairing each set's tree with every tree in the groups sharing one of its keys."""
    keys_with_group = keys.join(group_assignments, "set_id")
    probes = keys_with_group.select(
        "key", "set_id", _tree_id().alias("tree"), F.col("joined").alias("own")
    )
    matches = salted_join(
        probes,
        keys_with_group.select("key", "grove", "trees", "joined").distinct(),
        ["key"],
        "inner",
    )
    candidate_groups = (
        matches.filter("(own = joined) is not true")
        .select("set_id", "tree", "grove", "trees")
        .distinct()
    )
    candidate_trees = candidate_groups.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("trees") - 1))
    )
    return candidate_trees.select(
        "set_id", "tree", _tree_id(number=F.col("number")).alias("other")
    )


def _traverse_tree_pairs(
    full_sets: DataFrame, tree_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Traverse every candidate tree pair, including self-pairs, and materialize (set_id, root, links)."""

    def traverse(sets: pa.Table) -> pa.Table:
        return _link_trees(sets, threshold)

    pair_columns = {
        "left": F.least("tree", "other"),
        "right": F.greatest("tree", "other"),
    }
    assigned_sets = full_sets.select("set_id", "copies", "size", "shingles").join(
        tree_pairs, "set_id"
    )
    by_pair = (
        assigned_sets.withColumns(pair_columns)
        .repartition(get_shuffle_partitions(full_sets.sparkSession), *pair_columns)
        .groupBy(*pair_columns)
    )
    return stored(
        by_pair.applyInArrow(traverse, "set_id bigint, root bigint, links bigint")
    )


def _link_trees(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the component root and number of linked rows for each linked set in one tree pair."""
    sets = sets.sort_by(
        [("tree", "ascending"), ("size", "ascending"), ("set_id", "ascending")]
    )
    ids, copies, sizes, tree_ids = (
        sets[name].to_numpy() for name in ("set_id", "copies", "size", "tree")
    )
    bitmaps = build_token_bitmaps(
        sets["shingles"].combine_chunks().flatten().to_numpy(), sizes_to_bounds(sizes)
    )
    left_id, right_id = (sets[side][0].as_py() for side in ("left", "right"))
    trees = {
        tree_id: build_tree(bitmaps[tree_ids == tree_id], sizes[tree_ids == tree_id])
        for tree_id in {left_id, right_id}
    }
    left = trees[left_id]
    right = trees[right_id]
    offset = np.count_nonzero(tree_ids < right_id)

    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for left_rows, right_rows in find_similar_leaves(left, right, threshold):
        right_rows = right_rows + offset
        np.add.at(links, left_rows, copies[right_rows])
        np.add.at(links, right_rows, copies[left_rows])
        while (roots[left_rows] != roots[right_rows]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left_rows], roots[right_rows]),
                np.minimum(roots[left_rows], roots[right_rows]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return pa.table({"set_id": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )


def _build_results(members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize one result row per document identity.

    Only sets with a duplicate or a link need a component lookup; the rest are singleton components.
    """
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    link_counts = (
        links.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "set_id", "left")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked_sets = stored(
        sets.join(link_counts, "set_id", "left")
        .select(
            *_DIGEST_COLUMNS,
            *IDENTITY_COLUMNS,
            F.coalesce("root", "set_id").alias("root"),
            n_links.alias("n_links"),
        )
        .filter("n_links > 0")
    )
    representatives = stored(
        linked_sets.groupBy("root").agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
        )
    )
    by_set = stored(
        salted_join(linked_sets, representatives, ["root"]).select(
            *_DIGEST_COLUMNS, "first", "n_links"
        )
    )
    representative = F.coalesce("first", F.struct(*IDENTITY_COLUMNS))
    results = stored(
        salted_join(members, by_set, _DIGEST_COLUMNS)
        .select(
            *IDENTITY_COLUMNS,
            F.col("size").alias("n_shingles"),
            F.nullif(representative["id"], F.lit(MAX_ID)).alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (representative == F.struct(*IDENTITY_COLUMNS)).alias("is_first"),
        )
        .distinct()
    )
    release(linked_sets, representatives, by_set)
    return results
