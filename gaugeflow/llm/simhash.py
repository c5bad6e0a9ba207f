"""Near-duplicate detection by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``d`` only if some *variant* is within half of ``d`` of
both. Each fingerprint therefore emits its half-radius Hamming ball, and equal variants are grouped.
A ball is large (2,081 variants for ``d`` = 4), so it is shuffled by prefix: one row represents all
variants with the same leading bits (the ``route`` column), and the receiving task enumerates them.
"""

from itertools import combinations, repeat
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeflow.llm.columns import doc_id, row_digest, text_or_empty
from gaugeflow.llm.components import connected_components, find_local_roots
from gaugeflow.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# A bucket with too many variants is split by extending its prefix by this many bits.
SPLIT_BITS = 16
_SHINGLE_BATCH_SIZE = 1 << 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-shingle_size]
    ends = boundaries[shingle_size:] - 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text, as a long.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles. Words are split
    on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle is treated as one
    shingle, and a null text or one without words has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        binary_texts = pc.fill_null(texts, "").cast(pa.large_binary())
        return pa.array(
            [
                _compute_fingerprint(text.as_py(), shingle_words)
                for text in binary_texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, flips) for flips in range(radius + 1))


def _flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` bits in ``[low, high)``, fewest first."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset)
        for flips in range(max_flips + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64)


def _count_remaining_variants(num_bits: int, radius: int) -> Column:
    """Count a prefix's variants over the next ``num_bits`` bits, given the bits already flipped."""
    sizes = [
        _hamming_ball_size(num_bits, radius - flips) for flips in range(radius + 1)
    ]
    return F.lit(sizes)[F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))]


def _extend_prefixes(
    prefixes: DataFrame, prefix_bits: int, new_prefix_bits: int, radius: int
) -> DataFrame:
    """Explode prefixes of length ``prefix_bits`` into prefixes of length ``new_prefix_bits``."""
    masks = F.lit(
        _flip_masks(
            FINGERPRINT_BITS - new_prefix_bits, FINGERPRINT_BITS - prefix_bits, radius
        ).view(np.int64)
    )
    mask = F.explode(
        F.slice(
            masks, 1, _count_remaining_variants(new_prefix_bits - prefix_bits, radius)
        )
    )
    variant = F.col("variant").bitwiseXOR(F.col("mask"))
    return prefixes.select("fingerprint", "variant", mask.alias("mask")).select(
        "fingerprint",
        variant.alias("variant"),
        F.shiftrightunsigned(variant, FINGERPRINT_BITS - new_prefix_bits).alias(
            "route"
        ),
    )


def _link_collisions(
    prefixes: DataFrame, prefix_bits: int, max_distance: int
) -> DataFrame:
    """Return edges connecting the fingerprints that share a variant under these prefixes."""
    radius = ceil(max_distance / 2)
    suffix_bits = FINGERPRINT_BITS - prefix_bits
    masks = _flip_masks(0, suffix_bits, radius)

    def link_bucket(bucket: pa.Table) -> pa.Table:
        signed = np.sort(bucket["fingerprint"].to_numpy())
        unsigned = signed.view(np.uint64)
        prefix = np.uint64(
            (bucket["route"][0].as_py() << suffix_bits) % (1 << FINGERPRINT_BITS)
        )
        centres = unsigned & np.uint64((1 << suffix_bits) - 1) | prefix
        prefix_flips = np.bitwise_count(unsigned ^ centres)
        variants, source_rows = [], []
        for flips in range(radius + 1):
            rows = np.flatnonzero(prefix_flips == flips).astype(np.int32)
            ball_masks = masks[: _hamming_ball_size(suffix_bits, radius - flips)]
            variants.append((centres[rows, None] ^ ball_masks).ravel())
            source_rows.append(np.repeat(rows, len(ball_masks)))
        left, right = _find_collision_pairs(
            unsigned, np.concatenate(variants), np.concatenate(source_rows)
        )
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        roots = find_local_roots(len(unsigned), left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(unsigned)))
        return pa.table({"one": signed[non_roots], "other": signed[roots[non_roots]]})

    buckets = prefixes.select("route", "fingerprint").groupBy("route")
    return buckets.applyInArrow(link_bucket, "one long, other long")


def _find_collision_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, source_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking a shared variant's fingerprints to the one nearest it."""
    sorted_variants = np.sort(variants)
    shared_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    collisions = pc.indices_nonzero(
        pc.is_in(variants, value_set=pa.array(shared_variants))
    ).to_numpy()
    variants = variants[collisions]
    source_rows = source_rows[collisions]
    num_rows = len(fingerprints)
    group_ids = np.searchsorted(shared_variants, variants)
    distance = np.bitwise_count(fingerprints[source_rows] ^ variants).astype(np.int64)
    nearest = np.full(len(shared_variants), np.iinfo(np.int64).max)
    np.minimum.at(nearest, group_ids, distance * num_rows + source_rows)
    return np.divmod(
        np.unique(nearest[group_ids] % num_rows * num_rows + source_rows), num_rows
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket_variants: int = 1 << 22
) -> DataFrame:
    """Return edges ``(one, other)`` with the same components as all pairs within ``max_distance``.

    ``fingerprint`` values are deduplicated and nulls dropped. Fingerprints that share a variant are
    paired with the one nearest to it, which preserves connectivity by the triangle inequality and
    avoids an all-pairs comparison. No task enumerates more than ``max_bucket_variants`` at a time:
    a bucket skewed by many near-duplicates is split on a longer prefix, down to single variants if
    necessary.
    """
    radius = ceil(max_distance / 2)
    unique_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    num_variants = max(unique_fingerprints.count(), 1) * _hamming_ball_size(
        FINGERPRINT_BITS, radius
    )
    prefix_bits = min(
        max(ceil(log2(2 * num_variants / max_bucket_variants)), 4), FINGERPRINT_BITS
    )
    prefixes = _extend_prefixes(
        unique_fingerprints.withColumn("variant", F.col("fingerprint")),
        0,
        prefix_bits,
        radius,
    )
    edges = unique_fingerprints.select(
        F.col("fingerprint").alias("one"), F.lit(None).alias("other")
    ).limit(0)
    while prefix_bits < FINGERPRINT_BITS:
        bucket_sizes = prefixes.groupBy("route").agg(
            F.sum(
                _count_remaining_variants(FINGERPRINT_BITS - prefix_bits, radius)
            ).alias("load")
        )
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("load") > max_bucket_variants).select("route")
        )
        if skewed_buckets.isEmpty():
            break
        edges = edges.union(
            _link_collisions(
                prefixes.join(skewed_buckets, "route", "anti"),
                prefix_bits,
                max_distance,
            )
        )
        new_prefix_bits = min(prefix_bits + SPLIT_BITS, FINGERPRINT_BITS)
        prefixes = _extend_prefixes(
            materialize(prefixes.join(skewed_buckets, "route", "semi")),
            prefix_bits,
            new_prefix_bits,
            radius,
        )
        prefix_bits = new_prefix_bits
    return edges.union(_link_collisions(prefixes, prefix_bits, max_distance))


def _find_components(
    fingerprints: DataFrame, rank_col: str, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``root``, and each root's minimum rank as ``first``."""
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank_col).alias("first"))
    )
    roots = connected_components(link_fingerprints(unique_fingerprints, max_distance))
    with_roots = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    # Materialize so Spark can split join partitions skewed by a very large component.
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return with_roots.drop("first"), representatives


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Null and empty texts have the fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are also assigned to components; a component of only such rows
    has a null id. Empty input produces no rows.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(doc_id(), fingerprint))
    roots, representatives = _find_components(fingerprints, "doc_id", max_distance)
    return fingerprints.join(roots.join(representatives, "root"), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the whole row breaks
    ties. The texts are shuffled only once, for the join with the retained keys.
    """
    key_cols = [
        F.col("doc_id").isNull().alias("nameless"),
        F.zeroifnull("doc_id").alias("id"),
        row_digest(docs).alias("digest"),
    ]
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = docs.select(F.struct(*key_cols).alias("key"), fingerprint)
    _, representatives = _find_components(fingerprints, "key", max_distance)
    retained_keys = representatives.select("first.*")
    deduplicated = docs.select(*key_cols, F.struct("*").alias("row")).dropDuplicates(
        retained_keys.columns
    )
    # An inner join reuses the dropDuplicates partitioning; a semi join would be pushed below it.
    return deduplicated.join(retained_keys, retained_keys.columns).select("row.*")
