"""Test that piecewise hashes are robust to small edits and are compared by exact edit distance."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.llm.piecewise_hash import (
    MAX_PIECES,
    edit_distance,
    fingerprint,
    compute_fingerprint,
    fingerprint_similarity,
    compute_similarity,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def text_similarity(left: str, right: str) -> float:
    return compute_similarity(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[j])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [40, 600, 30_000])
def test_similarity_reflects_text_overlap(words):
    for seed in range(5):
        text = generate_text(seed, words)
        other_text = generate_text(seed + 100, words)
        third = len(text) // 3
        assert text_similarity(text, f"Now {text}") > 0.9
        assert text_similarity(text, text[:third] + text[third + 3 :]) > 0.85
        assert 0.45 < text_similarity(text, text[:-third] + other_text[:third]) < 0.85
        assert text_similarity(text, other_text) < 0.35


def test_suffix_of_long_text_affects_fingerprint():
    text = generate_text(1, 30_000)
    assert (
        len({compute_fingerprint(f"{text}{suffix}".encode()) for suffix in range(20)})
        > 10
    )


def test_incompatible_block_sizes_have_zero_similarity():
    assert compute_similarity("4:abcdefgh:abcd", "8:abcd:ab") == 1
    assert compute_similarity("4:abcdefgh:abcd", "16:abcdefgh:abcd") == 0


@given(st.binary(max_size=12), st.integers(0, 3000), st.binary(max_size=300))
def test_fingerprint_length_is_bounded_and_similarity_is_symmetric(
    pattern, repeats, suffix
):
    left = compute_fingerprint(pattern * repeats + suffix)
    right = compute_fingerprint(pattern * repeats)
    assert len(left) <= 2 * MAX_PIECES + 12
    assert (
        0
        <= compute_similarity(left, right)
        == compute_similarity(right, left)
        <= compute_similarity(left, left)
        == 1
    )


def test_column_functions_handle_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows()).select(
        "text", fingerprint("text").alias("print")
    )
    null_col = F.lit(None).cast("string")
    rows = docs_df.select(
        "*",
        fingerprint_similarity("print", "print"),
        fingerprint_similarity("print", null_col),
    ).collect()
    expected = [
        (text, compute_fingerprint((text or "").encode()), 1, None)
        for _, text, _ in make_edge_case_rows()
    ]
    assert Counter(map(tuple, rows)) == Counter(expected)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
