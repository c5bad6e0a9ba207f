"""Encode whole texts as token ids, using a vocabulary file of the ``tokenizers`` library."""

import os
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm.batches import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
)

# In DataFrames, token ids of this dtype are packed into a single binary value.
ID_TYPE = np.dtype("<u4")
MEMORY_BYTES = 64 << 20
TASK_BYTES = 256 << 20

# Synthetic text covering the cases where tokenization could depend on context beyond a word.
_PROBE_TEXT = (
    "It's the  end of THE line,\tisn't it? We'll see.\n\n 12 345.6 a1 x.y, (a) -- "
    "ΟΔΟΣ e\u0301 \u0301a 中文 \u00a0b \u3000 c.\r\n    def f(x):\n        return x. "
)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def estimate_workload(texts: DataFrame) -> tuple[int, int]:
    """Estimate the number of bytes to encode and the number of tasks to use.

    Each task caches the words it has encoded, so tasks are large and run in full waves across the
    cores. Tasks under a megabyte are not worth the overhead of loading the vocabulary.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_waves = ceil(total_bytes / (TASK_BYTES * num_cores))
    return total_bytes, min(num_waves * num_cores, ceil(total_bytes / (1 << 20)))


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Flag a space before a visible character, and a comma, period or newline after a to z."""
    left, right = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_visible = (right > 0x20) & (right != 0xC2) & ((right < 0xE1) | (right > 0xE3))
    is_lowercase = (left >= ord("a")) & (left <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (left == ord(" ")) & is_visible
    is_word_start[1:-1] |= is_lowercase & (
        (right == ord(",")) | (right == ord(".")) | (right == ord("\n"))
    )
    return is_word_start


class Encoder:
    """Encodes the texts of one task, without special tokens, and appends ``end_id`` to each.

    Most tokenizers never merge across words, so each distinct word is tokenized once and cached.
    Falls back to whole-text encoding if word-by-word encoding changes the result for a probe text,
    and for any text that contains one of the tokenizer's added tokens.
    """

    def __init__(self, vocabulary: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = self._ids = pa.chunked_array([], pa.large_binary())
        self.largest_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        by_word_ids, whole_text_ids = (
            self._encode(pa.array([_PROBE_TEXT]), by_word)[0]
            for by_word in (True, False)
        )
        self._by_word = np.array_equal(by_word_ids, whole_text_ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        ids, end_offsets = self._encode(texts, self._by_word)
        terminated_ids = np.insert(ids, end_offsets, self._end_id)
        return np.split(
            terminated_ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1]
        )

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset within them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_word_start = _mark_word_starts(data) & by_word
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_word_start[text_offsets[row] : text_offsets[row + 1]] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        end_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets[1:])]
        return id_bytes.view(ID_TYPE), end_offsets // ID_TYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words from the cache, tokenizing any misses."""
        # Probe with the cached words so the hash table is built on the much smaller input.
        matches = pc.index_in(self._words, value_set=words)
        cached_ids = self._ids.filter(matches.is_valid())
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(misses))
        encoded = [
            self._ask_library(misses[start : start + 512])
            for start in range(0, len(misses), 512)
        ]
        if encoded:
            self._remember(misses, pa.concat_arrays(encoded))
        return (
            pa.chunked_array(cached_ids.chunks + encoded, cached_ids.type)
            .combine_chunks()
            .take(indices)
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Append to the cache as a new chunk, so existing entries are never copied."""
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        # Frequent words tend to appear early, so evict the newer half of the cache.
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._words, self._ids = (
                entries[: len(entries) // 2] for entries in (self._words, self._ids)
            )

    def _ask_library(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), int)) * ID_TYPE.itemsize
        return from_bytes_and_offsets(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets
        )
