"""Tests for SimHash, ball hashing and connected components against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from gaugeflow.sources.workspace import create_literal_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_typical_rows,
    collect_document_rows,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text(1, 900)
NEAR_DUPLICATES = [
    (100 + edit, f"{LONG_TEXT} {generate_text(edit, edit)}", "a") for edit in range(25)
]
ROWS = [
    *make_typical_rows(30),
    *NEAR_DUPLICATES,
    (99, LONG_TEXT.upper().replace(" ", "\n "), "b"),
    *make_edge_case_rows(),
]


def reference_simhash(text):
    words = split_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(fingerprints, max_distance):
    pairs = [(a, b) for a in fingerprints for b in fingerprints]
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_simhash(text) for _, text, _ in ROWS]
    groups = find_near_duplicate_groups(set(fingerprints), 4)
    doc_fingerprints = [
        (row[0], fp) for row, fp in zip(ROWS, fingerprints) if row[0] is not None
    ]
    member_ids = [
        [doc_id for doc_id, other_fp in doc_fingerprints if other_fp in groups[fp]]
        for fp in fingerprints
    ]
    min_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return [
        (row[0], f"{fp:016x}", min_id)
        for row, fp, min_id in zip(ROWS, fingerprints, min_ids)
    ]


def test_groups_match_brute_force_reference(spark, expected):
    assert len({fp for _, fp, min_id in expected if min_id == 99}) > 5
    actual = near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_deduplication_keeps_only_lowest_id_per_group(spark, expected):
    expected_rows = {
        row for row, (doc_id, _, min_id) in zip(ROWS, expected) if doc_id == min_id
    }
    assert Counter(
        collect_document_rows(drop_near_duplicates(documents(spark, ROWS)))
    ) == Counter(expected_rows)


def test_deduplication_shuffles_text_once(spark, capsys):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, -1)
    try:
        drop_near_duplicates(documents(spark, make_typical_rows(5))).explain(
            "formatted"
        )
    finally:
        spark.conf.unset(conf_key)
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        len(exchanges) == 2
        and sum("Input [3]" in exchange for exchange in exchanges) == 1
    )


@pytest.mark.parametrize(
    "distance, route_variants", [(4, 1 << 22), (4, 60_000), (3, 1 << 22), (1, 40)]
)
def test_ball_hashing_components_match_brute_force_reference(
    spark, distance, route_variants
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(60)]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(150)]
    neighbours = [
        flip_random_bits(centre, 1 + i % 6) for i, centre in enumerate(centres)
    ]
    fingerprints = (
        np.array(centres + neighbours + dense_cluster, np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_literal_df(
        spark, [{"fingerprint": fp} for fp in [*fingerprints, None]], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, route_variants).collect()
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        set(fingerprints), distance
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-100, 100), 40)
    star_edges = [(900, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7000, 7000), (1, None)]
    edges_df = create_literal_df(
        spark, [{"one": a, "other": b} for a, b in edges], "one long, other long"
    )
    components = find_connected_components([*chain, 900, *range(500, 600)], edges[:-2])
    roots = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        roots.items()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
