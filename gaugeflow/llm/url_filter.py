"""URL filtering by rules and propagation over the host link graph, using built-in Spark functions.

Trust propagates along links from trusted seeds (TrustRank, Gyöngyi et al., 2004), because good
sites rarely link to bad ones. For the same reason distrust propagates backwards from blocked seeds
(Anti-TrustRank, Krishnan and Raj, 2006). Both are personalised PageRank.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import ascii_lower
from gaugeflow.sources.workspace import ScratchFolder, materialize

ALLOW, BLOCK = "allow", "block"
# Words that mark a host name as adult, gambling, pharmacy or advertising spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL_PATTERN, group
    )


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1))


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and any matching ``rule`` and ``verdict`` per page.

    The longest rule takes precedence, with ties going to block rules. A URL that is null or lacks
    ``://`` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    return parsed_urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct cross-host links ``(origin, target)`` from the pages' ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINK_PATTERN))
    )
    links = pages.select(
        _extract_host().alias("origin"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(F.col("target")))
    return links.filter(
        (F.col("origin") != "") & (F.col("origin") != F.col("target"))
    ).distinct()


def compute_seed_scores(
    rule_matches: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Compute the initial ``trust`` and ``distrust`` of each ``host``, from 0 to 1.

    They are the fractions of its pages that rules allow and block. A host with a blocked word as a
    separate token in its name gets a distrust of 1, even if it appears only as a link target.
    """
    target_hosts = links.select(F.col("target").alias("host"), F.lit(0).alias("pages"))
    hosts = rule_matches.select("host", F.lit(1).alias("pages"), "verdict")
    hosts = hosts.unionByName(target_hosts, allowMissingColumns=True)
    blocked_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    has_blocked_word = F.col("host").rlike(f"(?<![a-z])({blocked_pattern})(?![a-z])")

    def compute_page_fraction(verdict: str) -> Column:
        return F.zeroifnull(
            F.try_divide(F.count_if(F.col("verdict") == verdict), F.sum("pages"))
        )

    return hosts.groupBy("host").agg(
        F.when(has_blocked_word, 0.0)
        .otherwise(compute_page_fraction(ALLOW))
        .alias("trust"),
        F.when(has_blocked_word, 1.0)
        .otherwise(compute_page_fraction(BLOCK))
        .alias("distrust"),
    )


def propagate_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Propagate the seeds' ``trust`` forwards along the links and their ``distrust`` backwards.

    A host's score is its seed score plus ``damping`` times its neighbours' scores, each divided by
    that neighbour's degree. This is personalised PageRank, scaled so that seed weights do not
    depend on the number of hosts. Each iteration joins only the latest deltas and is materialized
    as a table, until no delta exceeds ``tolerance``. Hosts that receive no score are omitted.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "propagation ends only with a damping below 1 and a positive tolerance"
        )
    score_cols = ("trust", "distrust")
    node_key = ["kind", "host"]
    with ScratchFolder(seeds.sparkSession) as scratch:
        forward_edges = links.select(F.lit("trust"), "origin", "target")
        edges = forward_edges.union(
            links.select(F.lit("distrust"), "target", "origin")
        ).toDF(*node_key, "to")
        degrees = scratch.keep(
            edges.groupBy(*node_key).agg(F.count("*").alias("degree"))
        )
        deltas = seeds.unpivot("host", list(score_cols), "kind", "amount").filter(
            F.col("amount") > 0
        )
        all_deltas = deltas = scratch.keep(deltas)
        while not deltas.filter(F.col("amount") > tolerance).isEmpty():
            contributions = deltas.join(degrees, node_key).withColumn(
                "amount", damping * F.col("amount") / F.col("degree")
            )
            # Materialize so Spark can split join partitions skewed by a high-degree host.
            incoming = (
                scratch.keep(contributions)
                .join(edges, node_key)
                .groupBy("kind", "to")
                .sum("amount")
            )
            deltas = scratch.keep(incoming.toDF(*node_key, "amount"))
            all_deltas = all_deltas.unionByName(deltas)
        totals = [
            F.zeroifnull(
                F.sum(F.when(F.col("kind") == score_col, F.col("amount")))
            ).alias(score_col)
            for score_col in score_cols
        ]
        return materialize(all_deltas.groupBy("host").agg(*totals))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = 0.4,
    damping: float = 0.85,
) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``, ``html``).

    A matching rule takes precedence. Otherwise the host is blocked if its propagated ``distrust``
    reaches the threshold and exceeds its ``trust``; ties are allowed. Returns the columns of
    ``match_rules`` and both scores. Pages without a host are allowed, null html has no links,
    duplicate rows are preserved, and empty input produces no rows.
    """
    rule_matches = match_rules(pages, rules)
    links = materialize(extract_host_links(pages))
    scores = propagate_trust(
        compute_seed_scores(rule_matches, links, blocked_words), links, damping
    )
    scored_pages = rule_matches.join(scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
