"""The documents injected by these tests, including their contact details, are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, COPY, NEAR_COPY, JUNK, LEAK, PRIVATE = range(5000, 5006)


@pytest.fixture
def planted_dir(medium_dir, tmp_path):
    tables = {
        name: pq.read_table(table_path(medium_dir, name))
        for name in ("documents", "labels", "benchmark")
    }
    rng = random.Random(16)
    vocabulary = " ".join(tables["benchmark"]["text"].to_pylist()).split()
    clean_text, *other_texts = (" ".join(rng.sample(vocabulary, 200)) for _ in range(4))
    texts = {
        CLEAN: clean_text,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} and some more",
        JUNK: other_texts[0].replace(" ", " | "),
        LEAK: f"{other_texts[1]} {tables['benchmark']['text'][0]}",
        PRIVATE: f"{other_texts[2]} robin@example.org",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": "src1", "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    injected_docs = pa.Table.from_pylist(rows, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], injected_docs])
    for name, table in tables.items():
        pq.write_table(table, table_path(str(tmp_path), name))
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, planted_dir, store):
    mixed_rows = corpus_pipeline.run(spark, planted_dir, store.root).collect()
    remaining_ids = {CLEAN, COPY, NEAR_COPY, JUNK, LEAK, PRIVATE}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{JUNK}, {COPY, NEAR_COPY}, {LEAK}, set()]
    ):
        stage_df = ResultStore(spark, store.root).read(name)
        remaining_ids -= dropped_ids
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {
            row.doc_id for row in stage_df.filter(F.col("doc_id") >= CLEAN).collect()
        } == remaining_ids

    redacted = {row.doc_id: row for row in stage_df.collect()}
    assert (
        redacted[PRIVATE].text.endswith(" [EMAIL]") and "[" not in redacted[CLEAN].text
    )
    assert all(
        row.n_chars == len(row.text) and "@" not in row.text
        for row in redacted.values()
    )
    assert all(row[:5] == redacted[row.doc_id] for row in mixed_rows)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) <= 3
    n_words = [
        sum(len(row.text.split()) for row in rows)
        for rows in (mixed_rows, redacted.values())
    ]
    assert n_words[0] == pytest.approx(n_words[1], rel=1e-3)


def test_failed_run_resumes_unless_input_changed(
    spark, planted_dir, store, monkeypatch
):
    calls = []

    def select_injected_docs(spark, docs, sf_dir):
        calls.append("planted")
        return docs.filter(F.col("doc_id") >= CLEAN)

    def fail_once(spark, docs, sf_dir):
        calls.append("failing_once")
        return (
            docs.withColumn("text", F.raise_error("stopped").cast("string"))
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("planted", select_injected_docs), ("failing_once", fail_once)],
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, planted_dir, store.root)
    assert corpus_pipeline.run(spark, planted_dir, store.root).count() == 6
    assert calls == ["planted", "failing_once", "failing_once"]

    labels_path = table_path(planted_dir, "labels")
    pq.write_table(pq.read_table(labels_path).slice(1), labels_path)
    with pytest.raises(ValueError, match="other files"):
        corpus_pipeline.run(spark, planted_dir, store.root)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, medium_dir, name, stage):
    long_text = generate_text(random.Random(17), 30_000).translate(
        str.maketrans("0123456789", "aeioutnshr")
    )
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([long_text, *EDGE_CASE_TEXTS])
    ]
    docs = create_documents(
        spark, [*rows, *rows, (None, "no id at all", "en", "web", 12)], DOCUMENT_SCHEMA
    )
    result_df = stage(spark, docs, medium_dir)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert (
        {long_text, "no id at all"}
        <= {row.text for row in result_df.collect()}
        <= {row.text for row in docs.collect()}
    )
    assert stage(spark, docs.limit(0), medium_dir).collect() == []
