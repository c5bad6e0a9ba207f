"""Test mix targets against iterative quota redistribution, and check systematic sampling properties."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from gaugeflow.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_document_rows,
    generate_text,
    split_words,
)

SOURCES = ["hot", "hot", "hot", "B", "b", "é", "𝒳", "\uffee", None]
ROWS = [
    *(
        (doc_id, generate_text(doc_id, doc_id * 31 % 400), SOURCES[doc_id % 9])
        for doc_id in range(600)
    ),
    *make_edge_case_rows(),
    (700, "", "wordless"),
]


def redistribute_quotas(sizes, weights, total):
    capped_quotas = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_quotas
        }
        scale = (total - sum(capped_quotas.values())) / sum(uncapped_weights.values())
        over_cap = {
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not over_cap:
            return capped_quotas | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_quotas |= {source: 3 * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS), (5, 2, 1))


def test_sizes_and_targets_match_iterative_redistribution(plan):
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in ROWS
    ]
    source_sizes = defaultdict(int)
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    source_names = [*sorted(source_sizes.keys() - {None}), None]
    targets = redistribute_quotas(
        source_sizes, dict(zip(source_names, [5, 2, 1] * 4)), sum(source_sizes.values())
    )
    assert (
        1
        < sum(targets[name] == 3 * source_sizes[name] for name in source_names)
        < len(source_names)
    )

    rows = plan.collect()
    assert Counter(tuple(row[:3]) for row in rows) == Counter(doc_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])


def test_each_source_is_within_one_document_of_its_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        rate = rows[0].target / max(rows[0].source_size, 1)
        assert {row.copies for row in rows} <= {floor(rate), ceil(rate)} <= {0, 1, 2, 3}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows)


def test_plan_is_deterministic_across_many_range_partitions(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rerun_plan = plan_mix(documents(session, ROWS[::-1]).repartition(3), (5, 2, 1))
    assert Counter(rerun_plan.collect()) == Counter(plan.collect())


def test_mix_replicates_rows_according_to_plan(spark, plan):
    expected_copies = Counter()
    for row in plan.collect():
        expected_copies[row.doc_id, row.source, row.size] += row.copies
    mixed_rows = collect_document_rows(mix_documents(documents(spark, ROWS), plan))
    assert set(mixed_rows) <= set(ROWS)
    actual_copies = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in mixed_rows
    )
    assert actual_copies == +expected_copies


def test_named_weights_exclude_other_sources_and_respect_max_copies(spark):
    rows = [(1, "a b", "wanted"), (2, "c", None), (3, generate_text(3, 100), "other")]
    plan_df = plan_mix(documents(spark, rows), {"wanted": 0.7, None: 0.3}, max_copies=2)
    assert sorted(plan_df.select("doc_id", "target", "copies").collect()) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), (5, 2, 1)).collect() == []
