import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.knapsack import fit_budget, solve_subset_sum
from ebbwatch.llm.mixing import MixBudget, cycling_weights, mix_sources, plan_mix
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import create_local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents, words_of

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(8)
    sources = (
        ["big"] * 400 + ["Z"] * 60 + ["tiny"] * 3 + [None] * 80 + [""] * 50 + ["é"] * 45
    )
    rows = [
        ("w " * rng.choice([7, 7, rng.randrange(1, 90)]), source) for source in sources
    ]
    rows += [(text, "big") for text in [*EDGE_CASE_TEXTS, "w " * 5000]] + [
        (None, "silent")
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def redistribute_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_plan_redistributes_targets_and_selects_closest_feasible_totals(
    spark, many_partitions
):
    rows = generate_skewed_rows()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = redistribute_targets(sizes)
    docs = create_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan = sorted(plan_mix(docs, cycling_weights(docs)).collect())
    assert [(row.doc_id, row.size) for row in plan] == [
        (row[0], len(words_of(row[1]))) for row in rows
    ]
    for row in plan:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        totals = {round(target) // max(1, sizes[source]) * sizes[source]}
        for size in [row.size for row in plan if row.source == source]:
            totals |= {total + size for total in totals}
        assert abs(sampled_words[source] - round(target)) == min(
            abs(total - round(target)) for total in totals
        )

    reordered = create_documents(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(
        5
    )
    assert sorted(plan_mix(reordered, cycling_weights(docs)).collect()) == plan
    assert (
        sorted(plan_mix(docs, cycling_weights(docs), MixBudget(seed=1)).collect())
        != plan
    )


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark, no_broadcasts):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d e f", "y"),
        (3, None, "x"),
    ]
    docs = create_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = create_local_table(
        spark,
        [("x", 1.0), ("y", None), ("absent", 5.0)],
        "source string, weight double",
    )
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    assert sorted((row.text, row.copy) for row in mixed.collect()) == [
        ("a b", 1),
        ("a b", 2),
        ("c", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_mix_matches_plan_without_shuffling_documents(
    spark, many_partitions, capsys, share
):
    docs = create_documents(
        spark,
        [*generate_skewed_rows(), (None, "w " * 7, "big")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    docs, weights, budget = materialize(docs), cycling_weights(docs), MixBudget(share)
    mixed = mix_sources(docs, weights, budget)
    planned_copies = {
        row.doc_id: row.copies
        for row in plan_mix(docs, weights, budget).filter("copies > 0").collect()
    }
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    mixed.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_mix_returns_no_rows_for_empty_input(spark):
    docs = create_documents(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert mix_sources(docs, cycling_weights(docs)).collect() == []


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_subset_sum_finds_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), int)
    counts = np.array(list(counts_by_length.values()), int)
    selected_counts = solve_subset_sum(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = [
        np.dot(choice, lengths)
        for choice in product(*[range(count + 1) for count in counts])
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ lengths - budget) == min(
        abs(total - budget) for total in totals
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 3000)
    counts = np.full(2950, 10**7)
    budget = int(lengths @ counts) * 3 // 10 + 17
    selected_counts = fit_budget(
        lengths, counts, budget, 2**16, np.random.default_rng(0)
    )
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=1e-3)
