"""Turn documents into token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendworth.llm.arrays import sizes_to_bounds, flatten, iter_text_slices
from sendworth.llm.frames import encode_utf8

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 2**19

_ENCODE_BATCH_SIZE = 2**22
_WORDS_PER_CALL = 2**12
_WORDS_PER_STRING = 2**5
# The first bytes of characters that cannot be white space: visible ASCII, and lead bytes but those of Unicode spaces.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def default_tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """(doc_id, piece, start, length, token_ids): the ids of each whole text and then `end_id`, in pieces.

    Only a document longer than `length` is cut; its first piece takes the remainder and all others are full.
    `token_ids` holds little-endian unsigned 32-bit numbers. The tokenizer is a local file of the `tokenizers` library.

    A null or empty text is one piece that holds `end_id` alone. Every row gives its own pieces, whether its id is
    null, repeated or unique. Other columns are not returned, and no rows give no rows.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(definition)
        for batch in batches:
            for first, data, bounds in iter_text_slices(
                batch["text"], _ENCODE_BATCH_SIZE
            ):
                ids, id_bounds = encoder.encode(data, bounds)
                ids = np.insert(ids, id_bounds[1:], end_id).astype("<u4")
                sizes = np.diff(id_bounds) + 1
                counts = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - sizes_to_bounds(counts)[row]
                stop = sizes[row] - (counts[row] - 1 - piece) * length
                start = np.maximum(stop - length, 0)
                buffers = [
                    None,
                    pa.py_buffer((4 * sizes_to_bounds(stop - start)).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                places = {
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                }
                content = {
                    "token_ids": pa.Array.from_buffers(pa.binary(), len(row), buffers)
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(first + row)} | places | content
                )

    texts = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        encode_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    )


class CachingEncoder:
    """Gives the ids that the tokenizer gives, but asks it only once about a word that keeps coming.

    A byte-level tokenizer never merges across the space before a word, so a text may be encoded word by word.
    Any other kind of tokenizer is given whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(definition))
        if self._by_word:
            # The library's own cache of words would outlive the task in every thread that has used it.
            self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = _IS_WORD_START_BYTE.copy()
        for special in self._tokenizer.get_added_tokens_decoder().values():
            self._opens_word[special.content.encode()[0]] = False
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of flat texts, and the bounds of each text among them."""
        cuts = self._word_starts(data)
        cuts[bounds] = True
        edges = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new = coded.dictionary[len(self._words) :]
        asked = (
            self._ask(new[at : at + _WORDS_PER_CALL])
            for at in range(0, len(new), _WORDS_PER_CALL)
        )
        known = pa.concat_arrays([self._ids, *asked])
        ids = known.take(coded.indices[len(self._words) :])
        if self._by_word:
            self._words, self._ids = (
                coded.dictionary[:WORD_CACHE_SIZE],
                known[:WORD_CACHE_SIZE],
            )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(edges, bounds)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """True at each space before which the text can be cut without changing its ids."""
        starts = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            starts[spaces] = self._opens_word[data[spaces + 1]]
        return starts

    def _ask(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Words that may follow any text are sent as one string, which is much faster."""
        data, word_bounds = flatten(words)
        joinable = self._word_starts(data)[word_bounds[:-1]] & (
            np.diff(word_bounds) > 1
        )
        joinable[::_WORDS_PER_STRING] = False
        edges = [*word_bounds[:-1][~joinable], len(data)]
        texts = [data[start:stop].tobytes().decode() for start, stop in pairwise(edges)]
        found = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = pa.array(found, pa.large_list(pa.uint32()))
        if not self._by_word:
            return ids
        token_bounds = sizes_to_bounds(self._token_bytes[ids.values.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_bounds, word_bounds), ids.values
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Whether this is plain byte-level BPE, in which each character of a token stands for one byte of the text."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    plain_specials = all(
        all("!" <= character <= "~" for character in token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    return (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not (splitter.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and plain_specials
    )
