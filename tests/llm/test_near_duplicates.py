import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.minhash import OnePermutationHasher, shingle_sets
from ebbwatch.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ebbwatch.sources.tables import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_groups(texts: list) -> dict[int, tuple]:
    doc_shingles = [shingles(text) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if doc_shingles[a] and 100 * len(doc_shingles[a] & doc_shingles[b]) >= 75 * len(
            doc_shingles[a] | doc_shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return {
        i: (len(doc_shingles[i]), group, group == i) for i, group in enumerate(groups)
    }


def collect_duplicate_groups(
    spark, texts: list, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> dict[int, tuple]:
    rows = find_near_duplicate_groups(
        create_documents(spark, enumerate(texts)), settings
    ).collect()
    assert len(rows) == len(texts)
    return {row[0]: row[1:] for row in rows}


def generate_near_duplicate_texts() -> list:
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[apply_random_edits(rng, original, rng.randrange(7)) for _ in range(80)],
        *[
            f"{generate_text(rng, rng.randrange(5, 14), 6)} {passage} {generate_text(rng, 4, 6)}"
            for _ in range(80)
        ],
        *[
            long_text,
            apply_random_edits(rng, long_text, 300),
            original.upper(),
            "É b c",
            "é B C",
            "é b\nc",
            "a a a a a a a",
            "a a a a a",
        ],
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)


def test_finds_duplicate_pairs_not_involving_bucket_centre(spark, no_broadcasts):
    """In one large LSH bucket, comparing only against the centre (the passage alone) misses almost every pair."""
    rng = random.Random(2)
    settings = NearDuplicateSettings(n_bands=1, band_rows=1)
    passage = generate_text(rng, 150)
    suffixes = [generate_text(rng, 70) for _ in range(60)]
    texts = [
        passage,
        *[
            f"{passage} {apply_random_edits(rng, suffix, rng.randrange(7))}"
            for suffix in suffixes * 10
        ],
    ]
    min_hashes = [hashes[0] for hashes in shingle_sets(pa.array(texts), 5)]
    texts = [
        text for text, min_hash in zip(texts, min_hashes) if min_hash == min_hashes[0]
    ]
    expected = brute_force_groups(texts)
    assert 3 < len({group for _, group, _ in expected.values()}) < len(texts) / 2
    assert collect_duplicate_groups(spark, texts, settings) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    assert collect_duplicate_groups(spark, texts) == {
        0: (3, 0, True),
        1: (4, 0, False),
        2: (2, 2, True),
        3: (3, 3, True),
    }


def test_drop_near_duplicates_preserves_columns_and_deduplicates_rows(spark):
    rows = [("x y", 5), ("x y", 5), ("X Y", 7), ("x y", None), (None, 8), ("", 9)]
    docs = create_documents(spark, rows, "text string, doc_id long")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 5, 8, 9]


def test_empty_input_has_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == {}


@pytest.mark.parametrize("n_shingles", [8, 60, 2000])
def test_densified_signatures_estimate_jaccard_similarity(n_shingles):
    rng = np.random.default_rng(3)
    hasher = OnePermutationHasher(240)
    estimates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, n_shingles, dtype=np.uint64)
        subset = union[: n_shingles * 3 // 4]
        estimates.append(
            np.mean(
                hasher.signature(np.sort(union)) == hasher.signature(np.sort(subset))
            )
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_long_shuffled_chain_is_one_connected_component(spark):
    nodes = random.Random(4).sample(range(-100, 200), 300)
    edges = create_local_table(
        spark, [*zip(nodes, nodes[1:]), (900, 901), (950, 950)], "a long, b long"
    )
    expected = {node: -100 for node in nodes if node != -100} | {901: 900}
    assert dict(connected_components(edges).collect()) == expected
