"""Helpers for processing Arrow batches of text on executors, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20
COUNTERS_PER_STRIPE = 4096


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply a memory-intensive function with ``mapInArrow``, releasing memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that split the texts into chunks of at most ``CHUNK_BYTES`` plus one text."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"]))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all words in order and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: indices into ``distinct``, plus the word count of each text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split and dictionary-encode the texts so that each distinct word is processed only once."""
    words, lengths = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), lengths
    )


def aggregate_counters(
    docs: DataFrame,
    n_counters: int,
    update_counts: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate a fixed-size array of integer counters over all texts.

    ``update_counts`` increments the counters in place for one chunk of texts. Each task computes
    partial counts and shuffles them in stripes. Stripes are summed incrementally, so no task or
    the driver holds more than one set of counters.
    """
    n_stripes = -(-n_counters // COUNTERS_PER_STRIPE)
    schema = "stripe long, counts binary"

    def serialize_stripes(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_stripes = np.flatnonzero(counts.any(axis=1))
        serialized = pa.array(
            [counts[stripe].tobytes() for stripe in nonzero_stripes], pa.binary()
        )
        return pa.record_batch({"stripe": nonzero_stripes, "counts": serialized})

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((n_stripes, COUNTERS_PER_STRIPE), np.int64)
        for batch in batches:
            for stripe, serialized in zip(batch["stripe"].to_numpy(), batch["counts"]):
                counts[stripe] += np.frombuffer(serialized.as_buffer(), np.int64)
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_stripes * COUNTERS_PER_STRIPE, np.int64)
        for chunk in chunks(batches):
            update_counts(counts, chunk["text"])
        yield serialize_stripes(counts.reshape(n_stripes, -1))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_stripes(sum_stripes(batches))

    partial_counts = map_batches(docs.select("text"), count_partition, schema)
    total_counts = map_batches(
        partial_counts.repartition("stripe"), merge_counts, schema
    )
    return sum_stripes(total_counts.toArrow().to_batches()).ravel()[:n_counters]
