"""All keys and passwords in these tests are synthetic, generated from random characters."""

import random
import string

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ebbwatch.llm.secret_scan import (
    SecretScanner,
    build_dictionary,
    count_dictionary_letters,
)
from ebbwatch.llm.tree_sql import fit_boosted_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents

FINDING_SCHEMA = "before string, value string, after string, path string, label boolean"
DICTIONARY = [
    "inter",
    "national",
    "customer",
    "account",
    "manager",
    "factory",
    "counter",
]


def generate_finding(rng: random.Random) -> tuple:
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 41))
    )
    prefix = rng.choice(['token = "', "API_KEY=", "password: "])
    return rng.choice(
        [
            (prefix, token, "\n", "config/live.env", True),
            (prefix, token, "\n", None, True),
            (prefix, token, "\n", "tests/fixture.py", False),
            ("checksum: ", token, "\n", None, False),
            (
                prefix,
                "".join(rng.sample(DICTIONARY, 3)),
                "\n",
                "config/live.env",
                False,
            ),
            ("the ", "".join(rng.sample(DICTIONARY, 3)), " was", None, False),
        ]
    )


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    rng = random.Random(14)
    edge_cases = [(None, None, None, None, False), ("", "unlabelled", "", "", None)]
    return SecretScanner.train(
        create_documents(
            spark,
            [*edge_cases, *[generate_finding(rng) for _ in range(900)]],
            FINDING_SCHEMA,
        ),
        DICTIONARY,
    )


def test_filters_false_positives_from_unseen_findings(spark, scanner):
    rng = random.Random(15)
    findings = [generate_finding(rng) for _ in range(300)]
    rows = [
        (doc_id, f"\U0001f600 {''.join(parts)}", path)
        for doc_id, (*parts, path, _) in enumerate(findings)
    ]
    actual = sorted(
        scanner.scan(
            create_documents(spark, rows, "doc_id long, text string, path string"),
            "path",
        ).collect()
    )
    for row, (before, value, after, _, label) in zip(actual, findings):
        assert row.n_candidates == 1
        assert [span[:2] for span in row.secrets] == [
            (2 + len(before), 2 + len(before + value))
        ] * label
        assert (
            row.redacted
            == f"\U0001f600 {before}{'[SECRET]' if label else value}{after}"
        )


def test_scan_preserves_edge_case_long_and_duplicate_texts(spark, scanner):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "national" * 20_000,
        "the internationalcounter " * 2000,
    ]
    actual = scanner.scan(
        create_documents(spark, [(None, text) for text in texts])
    ).collect()
    assert sorted(row.redacted or "" for row in actual) == sorted(
        text or "" for text in texts
    )
    assert scanner.scan(create_documents(spark, [])).collect() == []


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    docs = create_documents(
        spark, enumerate(["x9AcCOUNTER_zz", "inte-r", "", "word word, other Word tiny"])
    )
    coverage_df = docs.orderBy("doc_id").select(
        count_dictionary_letters(F.col("text"), DICTIONARY)
    )
    assert [row[0] for row in coverage_df.collect()] == [9, 0, 0, 0]
    assert build_dictionary(docs, 3) == ["word", "inte", "other"]


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both true and false"):
        SecretScanner.train(create_documents(spark, [], FINDING_SCHEMA), DICTIONARY)


def test_tree_sql_scores_match_spark_ml(spark):
    features = "array(double(id % 7), double(id % 5) - 2) as features"
    examples_df = spark.range(200).selectExpr(features, "id % 7 > id % 4 as label")
    parameters = {"maxIter": 3, "maxDepth": 2, "stepSize": 0.5, "seed": 1}
    train_df = examples_df.selectExpr(
        "struct(features) as candidate", "double(label) as label", "features"
    )
    train_df = train_df.withColumn("features", array_to_vector("features"))
    scored_df = GBTClassifier(**parameters).fit(train_df).transform(train_df)
    for expected, actual in scored_df.selectExpr(
        "probability", fit_boosted_sql(examples_df, 200, **parameters)
    ).collect():
        assert actual == pytest.approx(expected[1])
