"""Nearest neighbours by inner product, with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and a pair of centroids defines a *cell*.
A query probes cells in order of the summed distance to their two centroids, where distance is the
negative inner product with the matching half of the query. The candidates in those cells are then
reranked exactly. Entries are split by cell order into shards of bounded size, and each query is
routed to the shards that hold its cells.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.batches import lengths_to_offsets
from gaugeflow.sources.workspace import materialize

MAX_CENTROIDS = 1024
_QUERY_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id long, vec_id long, cell long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for search.

    Drops rows with a null id and vectors that are null, all zero or contain a null or non-finite
    component. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    parts = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [(part @ centroids.T - half_sq_norms).argmax(axis=1) for part in parts]
    )


def _fit_k_means(
    points: np.ndarray, num_centroids: int, num_iterations: int = 15
) -> np.ndarray:
    points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:num_centroids]
    ]
    for _ in range(num_iterations):
        nearest = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(nearest, values, len(centroids)) for values in points.T], 1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Centroid pair (i, j) has cell id ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = np.hsplit(vectors, 2)
        return _find_nearest_centroids(left, self.first) * len(
            self.second
        ) + _find_nearest_centroids(right, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by increasing summed distance, using the multi-sequence algorithm."""
        left, right = np.split(query, 2)
        rows = sorted(zip((-self.first @ left).tolist(), range(len(self.first))))
        columns = sorted(zip((-self.second @ right).tolist(), range(len(self.second))))
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An index of codebooks, entries (``vec_id``, ``embedding``, ``cell``) and per-cell counts."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray


def _sample_vectors(vectors: DataFrame, sample_rows: int) -> pa.Table:
    """Collect up to ``sample_rows`` rows, sampled deterministically by id hash."""
    sampled_ids = (
        vectors.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(sample_rows)
    )
    return vectors.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def build_index(
    df: DataFrame, rows_per_cell: int = 32, sample_rows: int = 20_000
) -> MultiIndex:
    """Index all rows that pass ``filter_valid_vectors``, fitting codebooks on ``sample_rows`` rows.

    Cells average ``rows_per_cell`` entries until the codebooks reach ``MAX_CENTROIDS``. Shorter
    vectors are treated as zero-padded. Empty input produces an empty index.
    """
    vectors = materialize(filter_valid_vectors(df))
    num_vectors, max_length = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    width = 2 * ceil((max_length or 1) / 2)
    num_centroids = min(max(round(sqrt(num_vectors / rows_per_cell)), 2), MAX_CENTROIDS)
    halves = np.hsplit(
        _to_matrix(_sample_vectors(vectors, sample_rows)["embedding"], width), 2
    )
    codebooks = Codebooks(*(_fit_k_means(half, num_centroids) for half in halves))

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(embeddings, width)))

    entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


class _Shard:
    """An in-memory shard of index entries, sorted by cell and id."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, width: int, k: int):
        entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        vectors = _to_matrix(entries["embedding"], width)
        # Ties are broken by smallest id, so only the first k + 1 copies of a vector can be hits.
        codes = (
            pa.array([vector.tobytes() for vector in vectors])
            .dictionary_encode()
            .indices
        )
        codes = codes.to_numpy()
        order = np.argsort(codes, kind="stable")
        duplicate_rank = np.arange(len(order)) - np.searchsorted(
            codes[order], codes[order]
        )
        keep_indices = np.sort(order[duplicate_rank <= k])
        self.ids = entries["vec_id"].to_numpy()[keep_indices]
        self.cells = entries["cell"].to_numpy()[keep_indices]
        self.vectors, self.k = vectors[keep_indices], k

    def products(self, queries: np.ndarray, cells: pa.Array) -> np.ndarray:
        """Return query-by-entry inner products, with -inf for entries outside a query's cells."""
        products = np.full((len(queries), len(self.ids)), -np.inf)
        probed_cells = cells.flatten().to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        query_indices = np.repeat(
            np.arange(len(cells)), cells.value_lengths().to_numpy()
        )[order]
        unique_cells, counts = np.unique(probed_cells, return_counts=True)
        starts, ends = np.searchsorted(self.cells, [unique_cells, unique_cells + 1])
        for start, end, query_bounds in zip(
            starts, ends, pairwise(lengths_to_offsets(counts))
        ):
            rows = query_indices[slice(*query_bounds)]
            products[rows, start:end] = queries[rows] @ self.vectors[start:end].T
        return products

    def best(
        self, ids: np.ndarray, queries: np.ndarray, products: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top k entries for each query, excluding the query's own id.

        Floating-point error in a matrix product depends on its shape, so all candidates within
        rounding tolerance of the top k are rescored pairwise.
        """
        products[ids[:, None] == self.ids] = -np.inf
        k = min(self.k, len(self.ids))
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        cutoff = np.partition(products, -k, axis=1)[:, -k] - tolerance
        shortlists = list(
            map(np.flatnonzero, (products >= cutoff[:, None]) & (products > -np.inf))
        )
        scores = [
            (self.vectors[idx] * query).sum(axis=1)
            for idx, query in zip(shortlists, queries)
        ]
        top_k = [
            np.lexsort([self.ids[idx], -s])[: self.k]
            for idx, s in zip(shortlists, scores)
        ]
        hit_indices = np.concatenate([idx[top] for idx, top in zip(shortlists, top_k)])
        return pa.record_batch(
            {
                "query_id": np.repeat(ids, [len(top) for top in top_k]),
                "vec_id": self.ids[hit_indices],
                "cell": self.cells[hit_indices],
                "score": np.concatenate([s[top] for s, top in zip(scores, top_k)]),
            }
        )


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _brute_force_search(index: MultiIndex, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact k nearest neighbours of a small query sample by scanning all entries."""
    width = index.codebooks.width
    ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(sample["embedding"], width)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (_Shard(batch, width, k) for batch in batches):
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                rows = slice(start, start + _QUERY_BATCH_SIZE)
                yield shard.best(
                    ids[rows], queries[rows], queries[rows] @ shard.vectors.T
                )

    return _get_top_k_hits(index.entries.mapInArrow(scan_partition, _HITS_SCHEMA), k)


def calibrate_depth(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_queries: int = 200,
) -> int:
    """Estimate how many entries a query must scan to reach the target recall@k.

    The depth is measured against brute-force results for a sample of the queries, so it is small
    for clustered data and large for unclustered data.
    """
    sample = _sample_vectors(filter_valid_vectors(queries), sample_queries)
    ground_truth = _brute_force_search(index, sample, k).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    hit_cells = ground_truth["cell"].to_numpy()
    vectors = _to_matrix(sample["embedding"], index.codebooks.width)
    depths = []
    for query_id, query in zip(sample["vec_id"].to_pylist(), vectors):
        hit_counts = np.bincount(
            hit_cells[query_ids == query_id], minlength=len(index.cell_sizes)
        )
        cells = index.codebooks.walk(query)
        scanned = 0
        target_count = len(depths) + hit_counts.sum()
        while len(depths) < target_count:
            cell = next(cells)
            depths += [scanned + 1] * hit_counts[cell]
            scanned += index.cell_sizes[cell]
    return int(np.quantile(depths or [0], recall, method="higher"))


def _build_probes(
    index: MultiIndex, queries: DataFrame, depth: int, shard_rows: int
) -> DataFrame:
    """Return one row per query and probed shard, listing the cells to scan in that shard."""
    codebooks = index.codebooks
    sizes = index.cell_sizes
    offsets = lengths_to_offsets(sizes)
    first_shard = offsets[:-1] // shard_rows
    last_shard = (offsets[1:] - 1) // shard_rows

    def route_query(
        query: np.ndarray, cell_sizes: list[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        cells, scanned = [], 0
        for cell in filter(cell_sizes.__getitem__, codebooks.walk(query)):
            cells.append(cell)
            if (scanned := scanned + cell_sizes[cell]) >= depth:
                break
        cells = np.sort(np.array(cells, np.int32))
        shard_counts = last_shard[cells] - first_shard[cells] + 1
        shards = np.repeat(
            first_shard[cells] - lengths_to_offsets(shard_counts)[:-1], shard_counts
        )
        unique_shards, starts = np.unique(
            shards + np.arange(len(shards)), return_index=True
        )
        return zip(
            unique_shards.tolist(), np.split(np.repeat(cells, shard_counts), starts[1:])
        )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = sizes.tolist()
        for batch in batches:
            for chunk in pa.table(batch).to_batches(16):
                vectors = enumerate(_to_matrix(chunk["embedding"], codebooks.width))
                probes = [
                    (i, *route)
                    for i, q in vectors
                    for route in route_query(q, cell_sizes)
                ]
                if probes:
                    rows, shards, cells = zip(*probes)
                    routed = chunk.take(pa.array(rows)).append_column(
                        "shard", pa.array(shards)
                    )
                    yield routed.append_column("cells", pa.array(cells))

    vector_type = queries.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {vector_type}, shard long, cells array<int>"
    return queries.mapInArrow(generate_probes, schema)


def _assign_shards(index: MultiIndex, shard_rows: int) -> DataFrame:
    """Add a ``shard`` column to the entries, splitting large cells across shards by id hash."""
    sizes = index.cell_sizes
    offsets = lengths_to_offsets(index.cell_sizes)

    @F.arrow_udf("long")
    def compute_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (offsets[cell_ids] + id_hashes.to_numpy() % sizes[cell_ids]) // shard_rows
        )

    return index.entries.withColumn(
        "shard", compute_shard("cell", F.xxhash64("vec_id"))
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    depth: int | None = None,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query that passes ``filter_valid_vectors``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double
    precision. Ties are broken by smallest id. A query never matches its own id, and matches all
    other entries if there are fewer than k. Whole cells are probed until at least ``depth`` entries
    are covered; the default comes from ``calibrate_depth``. Each task reranks one shard for one
    block of the queries routed to it. ``shard_rows`` and ``block_queries`` do not affect results.
    """
    depth = max(calibrate_depth(index, queries, k) if depth is None else depth, k + 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(index.cell_sizes.sum() / shard_rows))
    valid_queries = filter_valid_vectors(queries).repartition(num_partitions, "vec_id")
    probes = materialize(_build_probes(index, valid_queries, depth, shard_rows))
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    block_counts = materialize(block_counts)
    salt = F.pmod(F.xxhash64("vec_id"), "blocks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted_probes = (
        probes.join(block_counts, "shard").withColumn("block", salt).drop("blocks")
    )
    candidates = _assign_shards(index, shard_rows).join(block_counts, "shard")
    candidates = candidates.withColumn("block", all_salts).drop("blocks")
    width = index.codebooks.width

    def rerank(query_block: pa.Table, entries: pa.Table) -> pa.Table:
        hits = []
        if len(entries):
            shard = _Shard(entries, width, k)
            for batch in filter(len, query_block.to_batches(_QUERY_BATCH_SIZE)):
                vectors = _to_matrix(batch["embedding"], width)
                products = shard.products(vectors, batch["cells"])
                hits.append(shard.best(batch["vec_id"].to_numpy(), vectors, products))
        fields = dict.fromkeys(["query_id", "vec_id", "cell"], pa.int64()) | {
            "score": pa.float64()
        }
        return pa.Table.from_batches(hits, pa.schema(fields))

    cogrouped = salted_probes.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    hits = _get_top_k_hits(cogrouped.applyInArrow(rerank, _HITS_SCHEMA), k)
    return hits.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: MultiIndex,
    queries: DataFrame,
    hits: DataFrame,
    k: int,
    sample_queries: int = 1000,
) -> float:
    """Return recall@k of ``hits`` on a query sample, or 1 if there are no true neighbours."""
    ground_truth = _brute_force_search(
        index, _sample_vectors(filter_valid_vectors(queries), sample_queries), k
    )
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        hits.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
