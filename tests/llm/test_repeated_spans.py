import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.repeated_spans import ShardingSettings, remove_repeated_spans
from ebbwatch.llm.suffix_automaton import SuffixAutomaton
from ebbwatch.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
    words_of,
)

SENTENCES = st.lists(
    st.lists(st.sampled_from("abc"), max_size=25).map(" ".join), min_size=1, max_size=4
)


def reference_deduplicated_words(texts: list, window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


def generate_repetitive_texts() -> list:
    rng = random.Random(5)
    passage = generate_text(rng, 55)
    line = generate_text(rng, 19)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(rng, rng.randrange(40), 4)} {passage} {generate_text(rng, 10, 4)}"
            for _ in range(50)
        ],
        *[
            f"{generate_text(rng, 30, 30)}\n{line}\n{generate_text(rng, 30, 30)}"
            for _ in range(40)
        ],
        *[apply_random_edits(rng, original, rng.randrange(12)) for _ in range(12)],
        *[
            long_text,
            apply_random_edits(rng, long_text, 200),
            "ha " * 900,
            "x y z " * 9,
            passage.upper(),
            f"{line} end " * 2,
        ],
    ]
    rng.shuffle(texts)
    return texts


def assert_matches_brute_force(
    spark, texts: list, window: int, sharding: ShardingSettings
) -> None:
    actual = sorted(
        remove_repeated_spans(
            create_documents(spark, enumerate(texts)), window, sharding
        ).collect()
    )
    assert [words_of(row.text) for row in actual] == reference_deduplicated_words(
        texts, window
    )
    for row, text in zip(actual, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.spans)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        assert row.n_removed or row.text == (text or "")


def test_broadcast_automata_match_brute_force(spark):
    assert_matches_brute_force(
        spark, generate_repetitive_texts(), 20, ShardingSettings()
    )


@pytest.mark.parametrize("broadcast_words", [0, 8000])
def test_sharding_settings_do_not_change_result(spark, no_broadcasts, broadcast_words):
    sharding = ShardingSettings(
        5,
        crowded=3,
        shard_words=2000,
        portion_words=1500,
        broadcast_words=broadcast_words,
    )
    assert_matches_brute_force(spark, generate_repetitive_texts(), 20, sharding)


def test_handles_short_windows_with_small_vocabulary(spark):
    rng = random.Random(6)
    assert_matches_brute_force(
        spark,
        [generate_text(rng, 60, 4) for _ in range(30)],
        6,
        ShardingSettings(anchor_words=4),
    )


def test_rows_with_duplicate_or_null_ids_do_not_self_match(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\na b c\ny z"),
        (3, "p q r s t"),
        (3, "p"),
    ]
    actual = remove_repeated_spans(create_documents(spark, rows), window=3).collect()
    assert sorted(row.text for row in actual) == ["a b c"] * 3 + [
        "p",
        "p q r s t",
        "x\ny z",
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_handles_empty_input_and_edge_case_texts(spark, texts):
    assert_matches_brute_force(spark, texts, 20, ShardingSettings())


@settings(deadline=None, database=None)
@given(reference=SENTENCES, streamed=SENTENCES)
def test_matching_statistics_returns_longest_match_lengths(reference, streamed):
    passages = pa.record_batch(
        {
            "doc_id": range(len(reference)),
            "start": [0] * len(reference),
            "text": reference,
        }
    )
    lengths, _ = SuffixAutomaton.of(passages, 3).matching_statistics(
        Words.of(pa.array(streamed))
    )
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(" ".join(words[end - n : end]) in text for text in reference)
        )
        for words in map(str.split, streamed)
        for end in range(1, len(words) + 1)
    ]
    assert lengths.tolist() == expected
