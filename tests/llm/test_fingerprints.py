import math
import random
from collections import Counter

import numpy as np
import pytest

from ebbwatch.llm.digests import WINDOW_BYTES, digest_texts, likeness, window_entropies
from ebbwatch.llm.fingerprints import fingerprint_similarity, fingerprint_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
)


def test_rolling_entropies_match_brute_force():
    data = (generate_text(random.Random(10), 80) + "a" * 50 + "é\x00" * 20).encode()
    expected = [
        -sum(
            n / WINDOW_BYTES * math.log2(n / WINDOW_BYTES)
            for n in Counter(data[i : i + WINDOW_BYTES]).values()
        )
        for i in range(len(data) - WINDOW_BYTES + 1)
    ]
    assert window_entropies(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1e-3
    )


def test_digests_are_independent_of_batching():
    rng = random.Random(11)
    texts = [
        generate_text(rng, n).encode()
        for n in (0, 1, 5, 6, 7, 12, 300, 40_000, 9000, 2)
    ] + [b"\x00", b"a" * 999]
    for text, batched_digest in zip(texts, digest_texts(texts)):
        assert np.array_equal(batched_digest, digest_texts([text])[0])
        assert batched_digest.any() == bool(text)
        assert likeness(batched_digest, batched_digest) == 1


@pytest.mark.parametrize("n_words", [100, 600, 20_000])
def test_similarity_increases_with_text_overlap(n_words):
    rng = random.Random(n_words)
    text = generate_text(rng, n_words)
    other = generate_text(rng, n_words)
    midpoint = len(text) // 2
    variants = [
        text,
        apply_random_edits(rng, text, n_words // 100),
        text[:midpoint] + other[:midpoint],
        other,
        "w1",
    ]
    original_digest, *digests = digest_texts([variant.encode() for variant in variants])
    near_duplicate, half_overlap, unrelated, single_word = [
        likeness(original_digest, digest) for digest in digests
    ]
    assert (
        near_duplicate > 0.7
        and 0.3 < half_overlap < 0.65
        and 0 <= unrelated < 0.1
        and 0 <= single_word < 0.1
    )
    assert likeness(digests[1], original_digest) == pytest.approx(half_overlap)


def test_stored_fingerprint_similarity_matches_inline_similarity(spark):
    text = generate_text(random.Random(12), 3000)
    pairs = [(value, value) for value in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("", text),
        (text, text[:9000]),
        (text, text[:9000]),
    ]
    docs = create_documents(
        spark,
        [(None, *pair) for pair in pairs],
        "doc_id long, text string, other string",
    )
    actual = fingerprint_texts(
        docs,
        {"a": "text", "b": "other"},
        {"fresh": ("text", "other")},
        ["text", "other"],
    )
    actual = actual.withColumn("stored", fingerprint_similarity("a", "b")).collect()
    assert len(actual) == len(pairs)
    for row in actual:
        assert row.stored == row.fresh
        assert (
            (row.a == row.b)
            == (row.fresh == 1)
            == ((row.text or "") == (row.other or ""))
        )


def test_default_columns_and_empty_table(spark):
    assert fingerprint_texts(create_documents(spark, [(None, None)])).collect() == [
        (None, "")
    ]
    assert fingerprint_texts(create_documents(spark, [])).collect() == []
