"""Test record set round trips, ordered and shuffled reads, and corruption detection."""

import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm.records import (
    CorruptRecordError,
    serialize_record,
    read_records,
    deserialize_record,
    write_records,
)
from gaugeflow.llm.tokenizing import read_vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, make_typical_rows

ROWS = make_edge_case_rows() + make_typical_rows(400, words=900)[::-1]


def write(docs_df, folder):
    write_records(
        docs_df,
        str(folder),
        read_vocabulary("byte_bpe_50k.json"),
        0,
        shard_bytes=100_000,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_path = tmp_path_factory.mktemp("records") / "a set"
    write(documents(spark, ROWS), output_path)
    return output_path


def test_token_ids_round_trip_in_ascending_doc_id_order(spark, folder):
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text, _ in ROWS
    )
    rows = sorted(read_records(spark, str(folder)).collect(), key=lambda row: row.start)
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == expected
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_shard_files_match_documented_format(folder):
    def masked_crc32(content):
        crc = zlib.crc32(content)
        return ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32

    shards = pq.read_table(folder / "manifest").to_pylist()
    assert len({shard["task"] for shard in shards}) > 1 and len(shards) > 4
    for shard in shards:
        content, offsets = (folder / f"{shard['name']}.records").read_bytes(), [0]
        while (offset := offsets[-1]) < len(content):
            length, length_checksum = struct.unpack_from("<QI", content, offset)
            payload, payload_checksum = struct.unpack_from(
                f"<{length}sI", content, offset + 12
            )
            assert (length_checksum, payload_checksum) == (
                masked_crc32(content[offset : offset + 8]),
                masked_crc32(payload),
            )
            assert payload[9] == 2
            offsets.append(offset + 16 + length)
        assert (
            np.fromfile(folder / f"{shard['name']}.index", "<u8")[::2].tolist()
            == offsets
        )


def test_seeded_shuffle_is_deterministic_and_ignores_orphaned_files(spark, folder):
    (folder / "000000-0000-failed.records").write_bytes(b"half a record")
    order, same_seed_order, other_seed_order = (
        [
            row.start
            for row in read_records(spark, str(folder), seed).select("start").collect()
        ]
        for seed in (1, 1, 2)
    )
    assert order == same_seed_order != other_seed_order and sorted(order) == sorted(
        other_seed_order
    )
    assert len(set(order)) == len(order) == len(ROWS)
    assert 0.3 < np.mean(np.diff(order) > 0) < 0.7


def test_detects_bit_flips_and_truncation():
    record = serialize_record(5, np.array([1, 2, 70_000], "<u4"))
    assert deserialize_record(record)[1].tolist() == [1, 2, 70_000]
    # Simulate corruption by truncating or flipping a bit at each byte offset.
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                deserialize_record(corrupted)


def test_completed_record_set_is_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS[:1]), folder)


def test_empty_input_writes_empty_record_set(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert read_records(spark, str(tmp_path)).collect() == []
