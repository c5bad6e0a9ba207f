"""Test that sequence packing keeps each token exactly once and differencing matches textbook results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm import packing
from gaugeflow.llm.packing import (
    partition_by_differencing,
    pack_windows,
    pack_documents,
)
from gaugeflow.llm.tokenizing import read_vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, make_typical_rows

ROWS = make_typical_rows(500, words=150) + make_edge_case_rows()
CAPACITY = 256


def pack(docs_df, **options):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    return pack_documents(
        docs_df, vocabulary, 1, CAPACITY, group_bytes=200_000, **options
    ).collect()


@pytest.fixture(scope="module")
def pieces(spark):
    return pack(documents(spark, ROWS))


def test_differencing_matches_textbook_partitions():
    assert sorted(
        total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]
    assert sorted(
        total for total, _ in partition_by_differencing([5, 5, 5, 4, 4, 3, 3, 1], 3)
    ) == [9, 10, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([6] * 10, 10)) == 10


@given(st.lists(st.integers(1, 50), max_size=80))
def test_windows_contain_each_item_once_and_respect_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


def test_each_token_is_packed_exactly_once(pieces):
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, _ in ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def test_sequences_are_contiguous_and_nearly_full(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == CAPACITY
    assert sum(sequence_lengths.values()) >= 0.985 * CAPACITY * len(sequence_lengths)


def test_packing_is_independent_of_input_partitioning(spark, pieces):
    assert Counter(pack(documents(spark, ROWS[::-1]).repartition(3))) == Counter(pieces)


def test_tasks_receive_one_document_group_per_batch(spark, pieces, monkeypatch):
    original_chunks = packing.chunks

    def enforce_single_group(batches):
        for batch in batches:
            if len(batch["group"].unique()) > 1:
                raise MemoryError("a batch holds more than one group")
            yield from original_chunks([batch])

    monkeypatch.setattr(packing, "chunks", enforce_single_group)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert Counter(pack(documents(spark, ROWS))) == Counter(pieces)


def test_short_documents_are_not_split_when_padding_is_unlimited(spark):
    packed = pack(documents(spark, make_typical_rows(300)), max_padding=math.inf)
    assert len(packed) == 300 and all(
        piece.length == piece.doc_tokens for piece in packed
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])) == []
