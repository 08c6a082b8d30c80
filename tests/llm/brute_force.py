"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from tests.llm.corpus import split_words


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts, width: int) -> set[int]:
    return {position for start in starts for position in range(start, start + width)}


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated = covered_positions(
        (
            start
            for start, ngram in enumerate(windows(words, 8))
            if ngram_counts[ngram] > 1
        ),
        8,
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_ngrams(texts: Sequence[str | None], width: int) -> list[list[str]]:
    """Return each text's words after removing previously seen n-grams, processing texts in input order."""
    seen, results = set(), []
    for text in texts:
        words, duplicate_starts = tuple(split_words(text)), []
        for start, ngram in enumerate(windows(words, width)):
            if ngram in seen:
                duplicate_starts.append(start)
            seen.add(ngram)
        removed = covered_positions(duplicate_starts, width)
        results.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return results


def remove_repeated_byte_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[bytes, int]]:
    """Return each text's remaining bytes and the number of contiguous spans removed."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for data in encoded for window in windows(data, width)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, width)):
            if window_counts[window] > 1:
                removal_mask[start : start + width] = b"\x01" * width
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((remaining, (b"\x00" + removal_mask).count(b"\x00\x01")))
    return results


def shingles(text: str | None) -> set[tuple]:
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(windows(words, 5)) or ({words} if words else set())


def links(texts: Sequence[str | None], threshold_pct: int) -> list[set[int]]:
    """For each text, return the indices of other texts with Jaccard similarity of at least `threshold_pct` percent."""
    shingle_sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    return [
        {
            candidate
            for candidate, overlap in Counter(
                candidate
                for shingle in shingle_set
                for candidate in inverted_index[shingle]
            ).items()
            if candidate != index
            and 100 * overlap
            >= threshold_pct
            * (len(shingle_set) + len(shingle_sets[candidate]) - overlap)
        }
        for index, shingle_set in enumerate(shingle_sets)
    ]


def find_reachable_nodes(neighbours: Sequence[set[int]], start: int) -> set[int]:
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited
