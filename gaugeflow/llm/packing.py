"""Packing of tokenised documents into training windows by multiway differencing.

Documents are hash-partitioned into groups of a few megabytes. Each group is encoded and packed
in one pass with the largest differencing method of Karmarkar and Karp (1982).
"""

import heapq
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import chunks, release_memory
from gaugeflow.llm.columns import select_id_and_text
from gaugeflow.llm.tokenizing import Encoder, estimate_workload

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
# A group that exceeds either limit is packed in multiple blocks.
BLOCK_DOCUMENTS = 20_000
BLOCK_TOKENS = 4 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:end])


def partition_by_differencing(
    lengths: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into ``num_windows`` windows of near-equal total length.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum window totals are merged repeatedly until one remains, pairing
    the fullest windows of one with the emptiest of the other. A partition is stored as a heap of
    its non-empty windows. Returns the total length and item indices of each non-empty window.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_total, merged = heapq.heappop(partitions)
        _, _, other_max_total, other = heapq.heappop(partitions)
        if len(merged) < len(other):
            merged, other = other, merged
        other.sort(reverse=True)
        for i in range(num_windows - len(merged), len(other)):
            (total, items), (other_total, other_items) = heapq.heappop(merged), other[i]
            items += other_items
            other[i] = total + other_total, items
        for window in other:
            heapq.heappush(merged, window)
        max_total = max(max_total, other_max_total, max(other)[0])
        min_total = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, tiebreaker, max_total, merged)
        )
    return partitions[0][3] if partitions else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows and return each window's item indices, fullest window first.

    No item may exceed ``capacity``. Starts from the lower bound on the window count and, on
    overflow, retries with enough extra windows to hold the excess, adding at least 0.5%.
    """
    num_windows = ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in windows)
        if not overflow:
            return [sorted(items) for _, items in sorted(windows, reverse=True)]
        num_windows += max(ceil(overflow / capacity), num_windows // 200)


def _fill_window_gaps(
    windows: list[list[Piece]], capacity: int, limit: int
) -> list[list[Piece]]:
    """Keep the first ``limit`` windows and split the remaining pieces across their largest gaps."""
    remaining = [piece for window in windows[limit:] for piece in window]
    for window in reversed(windows[:limit]):
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap and remaining:
            piece = remaining.pop()
            if len(piece.ids) > gap:
                remaining.append(piece.part(gap))
            window.append(piece.part(0, gap))
            gap -= len(window[-1].ids)
    return windows[:limit]


def _pack_block(
    documents: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    pieces = [
        document.part(start, start + capacity)
        for document in documents
        for start in range(0, document.doc_tokens, capacity)
    ]
    full_windows = [[piece] for piece in pieces if len(piece.ids) == capacity]
    short_pieces = [piece for piece in pieces if len(piece.ids) < capacity]
    assignments = pack_windows([len(piece.ids) for piece in short_pieces], capacity)
    windows = full_windows + [
        [short_pieces[item] for item in items] for items in assignments
    ]
    min_windows = sum(document.doc_tokens for document in documents) / capacity
    max_windows = min(min_windows * (1 + max_padding), len(windows))
    return _fill_window_gaps(
        windows, capacity, max(ceil(min_windows), int(max_windows))
    )


def _iter_encoded_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[list[Piece]]:
    """Encode one group's documents and yield them in blocks of bounded size."""
    block, num_tokens = [], 0
    for chunk in chunks(batches):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            if num_tokens >= BLOCK_TOKENS or len(block) >= BLOCK_DOCUMENTS:
                yield block
                block, num_tokens = [], 0
            block.append(Piece(doc_id, len(ids), 0, ids))
            num_tokens += len(ids)
    if block:
        yield block


def _pieces_to_record_batch(
    windows: list[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            length = len(piece.ids)
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece.ids.tobytes())
            offset += length
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence
    (pieces are contiguous), and ``ids`` as little-endian 32-bit integers. The result does not
    depend on the input partitioning.

    Documents are split at multiples of ``capacity``. If differencing leaves more padding per token
    than ``max_padding``, the emptiest windows are split up to fill the others. Set ``max_padding``
    to infinity to disable this.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    packed individually. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    total_bytes, num_tasks = estimate_workload(texts)
    num_groups = ceil(total_bytes / group_bytes)
    num_tasks = min(num_tasks, num_groups)
    encoder = None

    def pack_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Each task gets its own copy of this closure, so the groups in a task share one encoder.
        nonlocal encoder
        encoder = encoder or Encoder(vocabulary, end_id)
        sequence_id = key[1].as_py() << 32
        for block in _iter_encoded_blocks(batches, encoder):
            windows = _pack_block(block, capacity, max_padding)
            yield _pieces_to_record_batch(windows, sequence_id)
            sequence_id += len(windows)
        release_memory()

    partitioned = (
        texts.withColumn("lot", F.xxhash64("doc_id", "text"))
        .withColumn("group", F.pmod("lot", F.lit(num_groups)))
        .withColumn("task", (F.col("group") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("task", "group", "lot")
    )
    # Grouping ends each Arrow batch at a group boundary. Full-size text batches are ten times
    # larger and are buffered several times in off-heap memory during transfer to Python.
    schema = "".join(f"{name} long, " for name in _NUMERIC_COLUMNS) + "ids binary"
    return partitioned.groupBy("task", "group").applyInArrow(pack_group, schema)
