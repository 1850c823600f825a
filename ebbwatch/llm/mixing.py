"""Mix sources according to target weights, with word-level precision.

Each source is repeated in full as many times as its target allows. The remainder is a subset-sum
problem on the source's document length histogram, which is small: n words yield at most sqrt(2n)
distinct lengths. A seeded ranking then samples the required number of documents of each length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import (
    row_identity_key,
    with_join_hint,
    split_words,
    text_or_empty,
    deduplicate_documents,
)
from ebbwatch.llm.knapsack import fit_budget
from ebbwatch.operators.ordering import with_running_totals, with_rank
from ebbwatch.sources.scratch import materialize

_DRAW_BYTES = 48


@dataclass(frozen=True)
class MixBudget:
    """Size limits for a mix: `share` times the corpus word count, and at most `max_copies` per document.

    The last `knapsack_words` of each source's target are fitted by dynamic programming.
    """

    share: float = 1.0
    max_copies: int = 3
    knapsack_words: int = 2**16
    seed: int = 42


def cycling_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_rank(sources, "place", [F.asc_nulls_last("source")], first=0)
    return ranked.select(
        "source",
        F.lit(list(cycle))[(F.col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Compute how many copies of each document to include, given a table of `source` and `weight`.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies` and
    `taken` words. Any shortfall caused by `max_copies` is redistributed to the other sources by
    weight. Null is treated as a regular source. Sources without a positive weight and documents with
    no words get zero copies. Rows are deduplicated on id and text. Sampling depends only on the seed
    and the documents, not on their order or partitioning.
    """
    plan = _build_plan(deduplicate_documents(docs), weights, budget)
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", selected_words
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return one row per copy selected by `plan_mix`, numbered from 1 in `copy` (overwritten if present).

    Within each source and length, the documents with the lowest `draw` sort keys get an extra copy.
    The texts therefore only need to join a table of cutoffs, which is no larger than the histograms.
    """
    docs = deduplicate_documents(docs).drop("copy")
    draw_cutoff = F.max(F.when(F.col("copies") > F.col("passes"), F.col("draw"))).alias(
        "last_draw"
    )
    cutoffs = (
        _build_plan(docs, weights, budget)
        .filter("copies > 0")
        .groupBy("key", "size", "passes")
        .agg(draw_cutoff)
    )
    cutoffs = with_join_hint(cutoffs, F.octet_length("key") + _DRAW_BYTES)

    extra_copy = F.when(_shuffle_order(budget) <= cutoffs["last_draw"], 1).otherwise(0)
    copy_numbers = F.slice(
        F.sequence(F.lit(1), cutoffs["passes"] + 1), 1, cutoffs["passes"] + extra_copy
    )
    join_condition = (_source_key() == cutoffs["key"]) & (
        _word_count() == cutoffs["size"]
    )
    return docs.join(cutoffs, join_condition).select(
        docs["*"], F.explode(copy_numbers).alias("copy")
    )


def _build_plan(docs: DataFrame, weights: DataFrame, budget: MixBudget) -> DataFrame:
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _source_key(), _word_count(), _shuffle_order(budget)
        )
    )
    histogram = materialize(doc_sizes.groupBy("key", "size").count())
    quotas = _compute_quotas(
        histogram.join(_compute_source_targets(histogram, weights, budget), "key"),
        budget,
    )

    ranked = with_rank(doc_sizes, "rank", ["draw"], by=["key", "size"])
    copies = F.col("passes") + (F.col("rank") <= F.col("quota")).cast("int")
    return ranked.join(
        with_join_hint(quotas, F.octet_length("key")), ["key", "size"]
    ).withColumn("copies", copies)


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long").alias("size")


def _shuffle_order(budget: MixBudget) -> Column:
    """Build a seeded random sort key, with the document identity as a tiebreaker."""
    seeded_hash = F.xxhash64(F.lit(budget.seed), row_identity_key())
    return F.struct(
        seeded_hash.alias("number"), row_identity_key().alias("identity")
    ).alias("draw")


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's `target` by water-filling: weight times a common level, capped at its ceiling.

    Sources saturate in order of ceiling / weight. Each source gives a candidate level by assuming that
    all earlier sources are saturated, and the actual level is the maximum of these candidates.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        histogram.groupBy("key")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(positive_weights, "key", "left")
        .withColumn("ceiling", F.col("source_size") * budget.max_copies)
    )
    word_budget = (
        budget.share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    )
    totals = with_running_totals(
        sources.filter("weight is not null"),
        [F.col("ceiling") / F.col("weight"), "key"],
        {"ceilings": F.col("ceiling"), "weights": F.col("weight")},
    )
    remaining_weight = F.greatest(
        F.col("weights_total") - F.col("weights_before"), "weight"
    )
    level = totals.agg(
        F.zeroifnull(F.max((word_budget - F.col("ceilings_before")) / remaining_weight))
    ).first()[0]
    target = F.least(
        F.col("ceiling").cast("double"), F.zeroifnull("weight") * float(level)
    )
    return sources.select("key", "source_size", target.alias("target"))


def _compute_quotas(histogram: DataFrame, budget: MixBudget) -> DataFrame:
    """Compute, per source and length, the full `passes` and the `quota` of documents with an extra copy."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        lengths = source["size"].to_numpy()
        counts = source["count"].to_numpy()
        target = source["target"][0].as_py()
        source_size = source["source_size"][0].as_py()
        passes, remainder = divmod(round(target), max(1, source_size))
        has_words = lengths > 0
        quota = np.zeros_like(counts)
        rng = np.random.default_rng(budget.seed)
        quota[has_words] = fit_budget(
            lengths[has_words], counts[has_words], remainder, budget.knapsack_words, rng
        )
        return (
            source.select(["key", "size", "source_size", "target"])
            .append_column("passes", pa.array(passes * has_words, pa.int32()))
            .append_column("quota", pa.array(quota))
        )

    schema = (
        "key string, size long, source_size long, target double, passes int, quota long"
    )
    return histogram.groupBy("key").applyInArrow(compute_source_quotas, schema)
