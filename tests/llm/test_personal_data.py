"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

import pytest

from ebbwatch.llm.personal_data import RULE_BASED_KINDS, PersonalDataDetector
from ebbwatch.llm.personal_formats import (
    CANDIDATE_GENERATORS,
    generate_synthetic_examples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark) -> PersonalDataDetector:
    return PersonalDataDetector.train(generate_synthetic_examples(spark))


def reference_redaction(text: str, spans: list) -> str:
    result, max_end = "", 0
    for span in spans:
        if span.start >= max_end:
            result += f"{text[max_end : span.start]}[{span.kind.upper()}]"
        max_end = max(max_end, span.end)
    return result + text[max_end:]


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(13)
    fragments = ["a@b.c", "_", "@", ".", " ", "-", "\U0001f600é"]
    fragments += ["+1 (23) 456", "78", "1.2", "0255", "256", "4111111111111111"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=25)) for _ in range(600)],
    ]
    for row in detector.detect(create_documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert sorted(
            span[:3] for span in row.spans if span.kind in RULE_BASED_KINDS
        ) == sorted(expected)
        assert row.redacted == (text and reference_redaction(text, row.spans))


def test_redacts_ambiguous_formats_based_on_context(spark, detector):
    expected_redactions = {
        "Please call 2025550143 today": "Please call [LOCAL_PHONE] today",
        "Our office: (202) 555-0143.": "Our office: [LOCAL_PHONE].",
        "Ask robin [at] example [dot] org": "Ask [SPELLED_EMAIL]",
        "Ask robin at example dot org": "Ask [SPELLED_EMAIL]",
        "then +1 (202) 555-0143 4111111111111111 and": "then [LOCAL_PHONE] [OTHER_CARD] and",
        "then 192.0.2.17 4111111111111111 4111111111111111": "then [IP] [OTHER_CARD] [OTHER_CARD]",
        "SSN 900-12-3456": "SSN [NATIONAL_ID]",
        "Paid with 378282246310005 twice": "Paid with [OTHER_CARD] twice",
        "Send it to DE00 1234 5678 9012 3456 78": "Send it to [IBAN]",
        "Robin was born on 12/03/1984.": "Robin was born on [BIRTH_DATE].",
        "from 2001:db8:85a3::8a2e:370:7334": "from [IPV6]",
    }
    clean_texts = [
        "Your order 2025550143 has shipped",
        "Published 12/03/1984, at 10:30:15",
        "The years 1914-1918 cost 12 500 lives, see Version 2.0.",
        "Look at example.com for more",
        "It weighs 1234567890123456 grams",
    ]
    expected = expected_redactions | {text: text for text in clean_texts}
    docs = create_documents(
        spark,
        [(None, text, text) for text in expected],
        "doc_id long, text string, row string",
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    assert {row["row"]: row.text for row in redacted_df.collect()} == expected
    assert detector.thresholds.keys() == {
        generator.kind for generator in CANDIDATE_GENERATORS
    }


def test_handles_long_repetitive_texts_and_many_spans(spark, detector):
    texts = [
        "7" * 300_000,
        "1 " * 20_000,
        "a" * 300_000 + "@",
        "x@" + "b." * 50_000 + "c",
        "é me@example.org" * 20_000,
    ]
    actual = sorted(
        detector.detect(create_documents(spark, enumerate(texts))).collect()
    )
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1, 20_000]
    assert actual[-1].redacted == "é [EMAIL]" * 20_000


def test_handles_duplicate_rows_and_empty_input(spark, detector):
    docs = create_documents(spark, [(1, "at 192.0.2.1")] * 2)
    assert [row.text for row in detector.redact(docs).collect()] == ["at [IP]"] * 2
    assert detector.detect(docs.limit(0)).collect() == []
