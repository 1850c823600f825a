import random
import re

import pytest

from ebbwatch.llm.contamination import (
    OverlapSettings,
    find_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(
    text: str | None, items: list[tuple], settings: OverlapSettings
) -> tuple:
    words = normalised_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = normalised_words(item)
        window_size = min(len(item), settings.window_words)
        shingle_size = min(window_size, settings.shingle_words)
        starts = [
            start
            for start in range(len(words) - window_size + 1)
            if set(words[start : start + window_size]) & set(item)
        ]
        for item_start in range(len(item) - window_size + 1):
            for start in starts:
                shingle_matches = [
                    words[start + i : start + i + shingle_size]
                    == item[item_start + i : item_start + i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if 100 * sum(shingle_matches) >= settings.min_percent * len(
                    shingle_matches
                ):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "rule",
    [
        OverlapSettings(),
        OverlapSettings(shingle_words=3, min_percent=60, block_bytes=60_000),
    ],
)
def test_overlap_matches_brute_force_search(spark, rule):
    rng = random.Random(7)
    long_items = [generate_text(rng, n, 40) for n in (10, 11, 25, 30, 40)]
    items = [
        *enumerate([*long_items, "Ça va?", "Yes", "la " * 12, "?!", None], 7),
        (7, long_items[0]),
    ]
    items += [(100, long_items[2]), (None, "no id here")]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(rng, 9, 40)} {apply_random_edits(rng, item, n)}"
            for item in long_items
            for n in (0, 1, 2)
        ],
        *[item.upper().replace(" ", ",\n_") for item in long_items],
        *[
            " ".join(long_items[3].split()[:9]),
            "ÇA VA",
            "ça va",
            "va, YES",
            "ça",
            "la " * 30,
            "No id here",
        ],
        *["filler " * n + long_items[0] for n in (246, 247, 250, 255, 256, 20_000)],
    ]
    actual = find_benchmark_overlap(
        create_documents(spark, enumerate(texts)),
        create_documents(spark, items, ITEM_SCHEMA),
        rule,
    )
    assert [row[1:] for row in sorted(actual.collect())] == [
        reference_overlap(text, items, rule) for text in texts
    ]


def test_drop_contaminated_handles_duplicate_and_null_ids(spark, no_broadcasts):
    rows = [
        (1, "the answer"),
        (1, "clean"),
        (None, "The answer!"),
        (None, "fine"),
        (2, None),
        (2, None),
    ]
    docs = create_documents(spark, rows)
    clean_docs = drop_contaminated(
        docs, create_documents(spark, [(1, "the answer")], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.text or "" for row in clean_docs.collect()) == [
        "",
        "",
        "clean",
        "fine",
    ]


def test_empty_tables(spark):
    docs = create_documents(spark, [(1, "a b")])
    items = create_documents(spark, [(1, "a b")], ITEM_SCHEMA)
    assert find_benchmark_overlap(docs, items.limit(0)).collect() == [
        (1, 2, [], [], False)
    ]
    assert find_benchmark_overlap(docs.limit(0), items).collect() == []
