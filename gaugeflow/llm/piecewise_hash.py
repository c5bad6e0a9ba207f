"""Document fingerprints by context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last few bytes determines piece boundaries, so an edit changes only the
pieces that it touches. Each piece contributes one character to a signature. A fingerprint has the
form ``size:signature:signature``, with signatures at the block size (the mean piece length) and at
twice that size. ``fingerprint`` and ``fingerprint_similarity`` are column expressions that require
no shuffle.
"""

from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

WINDOW_BYTES = 8
MIN_PIECES = 48
MAX_PIECES = 256
# Signatures with no common substring of this length are treated as unrelated.
MIN_COMMON_SUBSTRING = 4
_BASE64_ALPHABET = ascii_letters + digits + "+/"
# Odd 64-bit multipliers from the golden ratio and SplitMix64, used to mix a window's bits.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_REMIX = np.uint64(0xBF58476D1CE4E5B9)


def _rolling_hashes(content: bytes) -> np.ndarray:
    """Return a 32-bit hash of the sliding window ending at each byte."""
    # Each window is read as one 64-bit integer, advancing one byte at a time.
    windows = np.ndarray(
        len(content), "<u8", bytes(WINDOW_BYTES - 1) + content, strides=(1,)
    )
    hashes = windows * _SCATTER
    hashes ^= hashes >> 32
    hashes *= _REMIX
    return (hashes >> 32).astype(np.uint32)


def _compute_signature(content: bytes, hashes: np.ndarray, block_size: int) -> str:
    boundaries = np.flatnonzero(hashes[:-1] < (1 << 32) // block_size) + 1
    # Repetitive text can trigger too many boundaries. Merge pieces so that no content is dropped.
    while len(boundaries) >= MAX_PIECES:
        boundaries = boundaries[1::2]
    pieces = pairwise([0, *boundaries.tolist(), len(content)])
    return "".join(
        [
            _BASE64_ALPHABET[xxh32_intdigest(content[start:end]) & 63]
            for start, end in pieces
        ]
    )


def compute_fingerprint(content: bytes) -> str:
    """Compute the fingerprint at the largest power-of-two block size that yields ``MIN_PIECES``."""
    if not content:
        return "1::"
    hashes, size = _rolling_hashes(content), 1
    if len(content) > MIN_PIECES:
        threshold = np.partition(hashes, MIN_PIECES - 1)[MIN_PIECES - 1]
        size = 1 << 32 - int(threshold).bit_length()
    return f"{size}:{_compute_signature(content, hashes, size)}:{_compute_signature(content, hashes, 2 * size)}"


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance with a bit-parallel algorithm (Hyyrö, 2004)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    size, fine, coarse = fingerprint.split(":")
    return {int(size): fine, 2 * int(size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    ngrams = (
        left[start : start + MIN_COMMON_SUBSTRING]
        for start in range(len(left) - MIN_COMMON_SUBSTRING + 1)
    )
    if not any(ngram in right for ngram in ngrams):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def compute_similarity(left: str, right: str) -> float:
    """Return two fingerprints' highest similarity at a shared block size, or 0 if there is none."""
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    shared_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in shared_sizes
        ),
        default=0.0,
    )


def fingerprint(text: Column | str) -> Column:
    """Return a bounded-length fingerprint of the full text, or ``1::`` for null or empty text."""

    @F.arrow_udf("string")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array(
            [compute_fingerprint(content.as_py() or b"") for content in raw],
            pa.string(),
        )

    return fingerprint_batch(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints in [0, 1]: 1 if equal, null if either is null."""

    @F.arrow_udf("double")
    def compare_batch(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [None if None in pair else compute_similarity(*pair) for pair in pairs],
            "double",
        )

    return compare_batch(left, right)
