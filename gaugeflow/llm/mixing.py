"""Mixing of sources to target weights by systematic sampling (Madow, 1949), in built-in functions.

A document's size is its number of words. Nothing is collected, and no source meets in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import WORD_PATTERN, doc_id, row_digest, text_or_empty
from gaugeflow.operators.frames import with_running_offset, with_totals
from gaugeflow.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Sums of decimals are exact, so they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(14, 11)"
_WEIGHT_TYPE = "decimal(15, 9)"


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("position") % len(weights)
        ]
    named = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*named, F.lit(0.0))


def compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Per ``source``: its ``position`` by name, its ``source_size`` and its ``target`` in words.

    Resharing the excess of capped sources until none is left ends at a common *level* of words
    per unit of weight. Take the sources in the order in which they fill up. Supposing that all
    before one are full gives a lower bound for that level, and the right supposition reaches it.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = sources.withColumn("nameless", F.col("source").isNull())
    sources = with_running_offset(sources, "position", ["nameless", "source"], F.lit(1))
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    sources = sources.withColumn("weight", _source_weight(weights).cast(_WEIGHT_TYPE))
    sources = sources.withColumn("full_at", F.try_divide(cap.cast("double"), weight))

    order = ["full_at", "position"]
    filling = with_running_offset(sources, "full_words", order, F.when(weight > 0, cap))
    filling = materialize(with_running_offset(filling, "full_weight", order, weight))
    totals = filling.agg(
        F.sum("source_size").alias("words"), F.sum(weight).alias("all_weight")
    )
    words_left = F.col("words") * float(share) - F.col("full_words")
    level = F.try_divide(words_left, F.col("all_weight") - F.col("full_weight"))
    levels = with_totals(filling, totals).agg(F.max(level).alias("level"))
    target = F.least(cap.cast("double"), F.zeroifnull("level") * weight).alias("target")
    return with_totals(filling, levels).select(
        "source", "position", "source_size", target
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row the mix takes.

    ``weights`` maps sources to weights (others get 0), or lists weights that repeat over the
    sources in code-point order, null last. The sources divide ``share`` of all words by weight.
    No ``target`` exceeds ``max_copies`` times the ``source_size``; the excess goes to the others.

    Every document of a source expects ``target / source_size`` copies. Those are summed along the
    source from one random offset, and a document is taken once per integer that its stretch
    crosses. Documents are in order of size, so a source misses its target by less than its
    largest document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the
    row's ``digest``. A null source is a source, a null text has size 0, and a source without
    words gets no copies. Repeated rows and rows without an id are each planned. Equal sizes are
    ordered by a seeded hash, so reruns agree. No documents give no rows.
    """
    sizes = docs.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        row_digest(docs).alias("digest"),
    )
    sizes = materialize(sizes)
    targets = materialize(compute_source_targets(sizes, weights, share, max_copies))
    targets = targets.withColumnRenamed("source", "name")
    expected = F.zeroifnull(F.try_divide("target", "source_size")).cast(_COPIES_TYPE)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"expected": expected, "lot": F.xxhash64("doc_id", F.lit(seed))}
    )
    summed = with_running_offset(
        rows,
        "before",
        ["size", "lot", "digest"],
        F.col("expected"),
        within=["position"],
    )
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    start = F.col("before") + offset
    copies = (
        (F.floor(start + F.col("expected")) - F.floor(start))
        .cast("long")
        .alias("copies")
    )
    return summed.select(
        "doc_id", "source", "size", "source_size", "target", copies, "digest"
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with all their columns, each as often as the ``plan_mix`` of those rows takes it."""
    key = [F.zeroifnull(F.col("doc_id").cast("long")).alias("id"), "digest"]
    taken = (
        plan.filter(F.col("copies") > 0)
        .groupBy(*key)
        .agg(F.sum("copies").alias("copies"))
    )
    rows = docs.select(
        key[0], row_digest(docs).alias("digest"), F.struct("*").alias("row")
    )
    planned = rows.dropDuplicates(["id", "digest"]).join(taken, ["id", "digest"])
    return planned.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
