"""Tests for URL rules, and for trust propagation against an exact solution. Hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.jobs import URL_RULES
from gaugeflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    match_rules,
    propagate_trust,
)
from gaugeflow.sources.workspace import create_literal_df
from tests.comparing import collect_sorted_rows


def make_pages_df(spark, rows):
    records = [dict(zip(["page_id", "url", "html"], row)) for row in rows]
    pages_df = create_literal_df(
        spark, records, "page_id long, url string, html string"
    )
    return pages_df.withColumns(
        dict.fromkeys(["host", "path", "verdict", "target"], F.lit("extra"))
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        ("http://example.org?next=/es/", "example.org", "", None, None),
        ("x://É.com/fr/\nb://c.org/", "É.com", "/fr/\nb://c.org/", "com/fr/", ALLOW),
        ("://com/de/", "com", "/de/", "com/de/", BLOCK),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    )
    matched_rows = collect_sorted_rows(match_rules(pages_df, URL_RULES))
    assert [row[1:] for row in matched_rows] == [case[1:] for case in cases]
    tied_df = match_rules(pages_df, [Rule(ALLOW, "org"), Rule(BLOCK, "org")])
    assert collect_sorted_rows(tied_df, "verdict")[-1] == (BLOCK,)


def test_scores_match_forward_and_reverse_personalised_pagerank(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((12, 12)) < 0.25) & ~np.eye(12, dtype=bool)
    trust = np.eye(12)[0] + 0.5 * np.eye(12)[3]
    distrust = np.eye(12)[7]
    links = [
        {"origin": f"h{a:02}", "target": f"h{b:02}"} for a, b in np.argwhere(adjacency)
    ]
    seeds = [
        {"host": f"h{n:02}", "trust": trust[n], "distrust": distrust[n]}
        for n in range(12)
    ]
    scores_df = propagate_trust(
        create_literal_df(spark, seeds, "host string, trust double, distrust double"),
        create_literal_df(spark, links, "origin string, target string"),
        damping=0.4,
        tolerance=0.002,
    )
    actual = np.zeros((12, 2))
    for host, *values in scores_df.collect():
        actual[int(host[1:])] = values
    for column, (edges, seed) in enumerate(
        [(adjacency, trust), (adjacency.T, distrust)]
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(12) - 0.4 * transition_matrix.T, seed)
        np.testing.assert_allclose(actual[:, column], expected, atol=0.002)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trust_is_higher(spark):
    rows = [
        (
            1,
            "http://farm.test/",
            f"{'<a ' * 50_000}<A class=x HREF='//Top-Casino.test/'>win</a>",
        ),
        (2, "http://feeder.test/", '<a href="https://farm.test/x"><a href="/own">'),
        (3, "http://library.test/", "<a href=http://news.test>"),
        (4, "http://news.test/", '<a href="http://top-casino.test">'),
        (
            5,
            "http://downloads.test/",
            '<img src="http://farm.test"> <a data-href="//farm.test">',
        ),
        (6, "http://farm.test/about", None),
        (7, None, '<a href="http://top-casino.test">'),
        (8, "http://xxx.test/", ""),
        (8, "http://xxx.test/", ""),
        (None, None, None),
    ]
    rules = [Rule(ALLOW, "library.test"), Rule(BLOCK, "news.test", "/private/")]
    classified_df = classify_urls(make_pages_df(spark, rows), rules, threshold=0.3)
    blocked_ids = [
        page_id
        for page_id, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
        if verdict == BLOCK
    ]
    assert (
        blocked_ids == [1, 2, 6, 8, 8]
        and classified_df.filter(F.col("verdict") == ALLOW).count() == 5
    )
    assert classified_df.filter("page_id = 2").first().distrust == pytest.approx(
        0.85 * 0.85 / 2
    )


def test_explicit_rule_overrides_graph_scores(spark):
    rows = [(1, "http://casino.com/fr/", None), (2, "http://casino.com/en/", None)]
    classified_df = classify_urls(make_pages_df(spark, rows), URL_RULES)
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, ALLOW),
        (2, BLOCK),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_pages_df(spark, []), [], blocked_words=[]).collect() == []
