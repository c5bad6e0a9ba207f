"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a folder of shards and a Parquet ``manifest`` that lists them in order. All
numbers are little-endian. ``<shard>.records`` holds one record per document:

    u64 payload length | u32 masked CRC-32 of that length | payload | u32 masked CRC-32 of it
    payload:  u8 1 if there is an id | i64 doc_id | u8 bytes per token id | the token ids

``<shard>.index`` holds two u64 per record, its byte offset and its token offset within the
shard, and a final pair marking the end of the shard.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.batches import CHUNK_BYTES, chunks
from gaugeflow.llm.columns import select_id_and_text
from gaugeflow.llm.tokenizing import ID_TYPE, Encoder, estimate_workload
from gaugeflow.operators.frames import with_running_offset
from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.workspace import staged

_HEADER_FORMAT = "<?qB"
# Standard CRC masking constant, added after rotating the checksum.
_MASK_DELTA = 0xA282EAD8
_SHARDS_SCHEMA = "task int, part int, name string, records long, tokens long"


class CorruptRecordError(ValueError):
    """A record does not match its checksums or its index."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, masked so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a length-delimited, checksummed record."""
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id is not None, doc_id or 0, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def deserialize_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record and return its document id and token ids."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked_checksum(length):
        raise CorruptRecordError("a record's length does not match its checksum")
    if int.from_bytes(length, "little") != len(payload):
        raise CorruptRecordError("a record is not as long as it says")
    if record[-4:] != masked_checksum(payload):
        raise CorruptRecordError("a record's payload does not match its checksum")
    has_id, doc_id, bytes_per_token = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids


def _to_arrow_uri(folder: SharedPath) -> str:
    """Return the folder's URI in the form PyArrow file systems expect."""
    return quote(folder.uri().replace("s3a://", "s3://", 1), safe=":/@")


def _write_shard(
    uri: str,
    name: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_bytes: int,
) -> dict:
    """Write documents until the shard is full, and return its manifest entry."""
    fs, folder = FileSystem.from_uri(uri)
    index = bytearray(16)
    bytes_written = 0
    num_tokens = 0
    with fs.open_output_stream(
        f"{folder}/{name}.records", buffer_size=CHUNK_BYTES
    ) as out:
        for doc_id, token_ids in documents:
            bytes_written += out.write(serialize_record(doc_id, token_ids))
            num_tokens += len(token_ids)
            index += struct.pack("<QQ", bytes_written, num_tokens)
            if bytes_written >= shard_bytes:
                break
    with fs.open_output_stream(f"{folder}/{name}.index") as out:
        out.write(index)
    return {"name": name, "records": len(index) // 16 - 1, "tokens": num_tokens}


def write_records(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize the documents and write them to a folder, in ascending ``doc_id`` order.

    Token ids take two bytes if the vocabulary allows it. Each task attempt uses unique file names,
    and only shards in the committed manifest belong to the set, so task retries and aborted runs
    are safe. Raises ``FileExistsError`` if the folder already has a manifest.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, duplicate rows are
    preserved, and rows that share an id are ordered by a hash of their text. Empty input produces
    an empty manifest.
    """
    output_path = SharedPath(docs.sparkSession, folder)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a record set")
    texts = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    uri, (_, num_tasks) = _to_arrow_uri(output_path), estimate_workload(texts)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = first_batch["task"][0].as_py()
        encoder = Encoder(vocabulary, end_id)
        storage_dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
        documents = (
            (doc_id, token_ids.astype(storage_dtype))
            for chunk in chunks(chain([first_batch], batches))
            for doc_id, token_ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            )
        )
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for shard_number, first_doc in enumerate(documents):
            name = f"{partition_id:06}-{shard_number:04}-{uuid4().hex[:12]}"
            entry = _write_shard(uri, name, chain([first_doc], documents), shard_bytes)
            sort_key = {"task": np.int32(partition_id), "part": np.int32(shard_number)}
            yield pa.RecordBatch.from_pylist([sort_key | entry])

    sorted_texts = texts.repartitionByRange(
        num_tasks, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    with_partition_id = sorted_texts.select(
        "doc_id", "text", F.spark_partition_id().alias("task")
    )
    with staged(
        with_partition_id.mapInArrow(write_partition, _SHARDS_SCHEMA)
    ) as shards:
        manifest = with_running_offset(
            shards, "start", ["task", "part"], F.col("tokens")
        )
        manifest.write.parquet(str(output_path / "manifest"))


def _read_shard(
    uri: str, shard: dict, seed: int | None
) -> Iterator[tuple[int | None, int, bytes]]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{folder}/{shard['name']}.index") as source:
        byte_offsets, token_offsets = (
            np.frombuffer(source.read(), "<u8").reshape(-1, 2).T.tolist()
        )
    if (
        len(byte_offsets) != shard["records"] + 1
        or token_offsets[-1] != shard["tokens"]
    ):
        raise CorruptRecordError(
            f"the index of {shard['name']} does not match the manifest"
        )
    with fs.open_input_file(f"{folder}/{shard['name']}.records") as source:
        data = source.read()
    read_order = np.arange(shard["records"])
    if seed is not None:
        np.random.default_rng([seed, shard["start"]]).shuffle(read_order)
    for i in read_order.tolist():
        doc_id, token_ids = deserialize_record(
            data[byte_offsets[i] : byte_offsets[i + 1]]
        )
        if len(token_ids) != token_offsets[i + 1] - token_offsets[i]:
            raise CorruptRecordError(
                f"the index of {shard['name']} does not match its records"
            )
        yield doc_id, shard["start"] + token_offsets[i], token_ids.astype(
            ID_TYPE
        ).tobytes()


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a record set, validating every record.

    Returns ``doc_id``, ``start`` (the token count of all earlier records), ``n_tokens`` and ``ids``
    as little-endian 32-bit integers. With a seed, the shards are shuffled deterministically, as
    are the records within each shard, using its index.
    """
    input_path = SharedPath(spark, folder)
    uri = _to_arrow_uri(input_path)
    manifest = spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        str(input_path / "manifest")
    )
    arrow_schema = pa.schema(
        {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            for records_read, row in enumerate(
                _read_shard(uri, shard, shuffle_seed), 1
            ):
                rows.append(row)
                buffered_bytes += len(row[-1])
                if buffered_bytes >= CHUNK_BYTES or records_read == shard["records"]:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_bytes = [], 0

    sort_key = (
        "start" if shuffle_seed is None else F.xxhash64("start", F.lit(shuffle_seed))
    )
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), sort_key
    )
    records = partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return records.select("doc_id", "start", n_tokens.alias("n_tokens"), "ids")
