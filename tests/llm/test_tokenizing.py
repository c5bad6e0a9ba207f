"""Tests that per-word encoding matches full-text encoding by the tokenizers library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gaugeflow.llm import tokenizing
from gaugeflow.llm.tokenizing import Encoder, read_vocabulary

FRAGMENTS = [
    *" \n\t\r,.'-aZs7éΣ中😀\u0301\u00a0\u0085\u2003\u3000\x1c\x00",
    *["  ", "'ll", "river", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)


@cache
def both_ways(name):
    vocabulary = read_vocabulary(name)
    return Encoder(vocabulary, end_id=7), Tokenizer.from_str(vocabulary)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    assert_same_ids(*both_ways(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        Encoder(tokenizer.to_str(), end_id=7), tokenizer, ["flood, river.\ndam"]
    )


def test_cache_miss_does_not_copy_cached_words():
    encoder = Encoder(read_vocabulary("word_bpe_49k.json"), 7)
    pool = pa.default_memory_pool()
    text = " ".join(f"streamgauge{i:020}" for i in range(20_000))
    encoder.encode(pa.array([text]))
    bytes_before = pool.total_bytes_allocated()
    encoder.encode(pa.array(["weir"]))
    assert pool.total_bytes_allocated() - bytes_before < len(text) / 2


def test_words_are_reencoded_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    vocabulary = read_vocabulary("word_bpe_49k.json")
    encoder = Encoder(vocabulary, end_id=7)
    tokenizer = Tokenizer.from_str(vocabulary)
    for step in (1, 2, 3, 1):
        assert_same_ids(
            encoder, tokenizer, [" ".join(f"w{n}" for n in range(0, 300, step))]
        )
