"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and sample.

    spark-submit corpus_pipeline.py /data /results/mix

The input directory contains `documents`, `labels` and `benchmark`. Each stage takes the Spark session,
the previous stage's output and that directory. Null and empty texts, null sources and extra columns
pass through unless a stage rejects them. Empty input produces empty output.
"""

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.contamination import drop_contaminated
from ebbwatch.llm.mixing import cycling_weights, mix_sources
from ebbwatch.llm.near_duplicates import drop_near_duplicates
from ebbwatch.llm.personal_data import PersonalDataDetector
from ebbwatch.llm.personal_formats import generate_synthetic_examples
from ebbwatch.llm.quality import QualityModel
from ebbwatch.llm.queries import read_corpus_table, training_labels
from ebbwatch.session import build_session
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    model = QualityModel.train(
        read_corpus_table(spark, sf_dir), training_labels(spark, sf_dir)
    )
    return model.keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    redacted = PersonalDataDetector.train(generate_synthetic_examples(spark)).redact(
        docs
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with weights cycling through 1, 2, 3.

    Returns one row per sampled copy. Documents with no words are dropped.
    """
    return mix_sources(docs, cycling_weights(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output as Parquet for the next stage to read.

    Tables are written under `output`, or to the session's shared checkpoint directory by default.
    Rerunning with the same `output` resumes from the first incomplete stage, and fails if the input
    files have changed.
    """
    if output:
        store = ResultStore(spark, output)
        store.claim(
            [table_path(sf_dir, name) for name in INPUT_TABLES],
            [name for name, _ in STAGES],
        )
    else:
        store = ResultStore.scratch(spark, "corpus")
    completed_stages = list(takewhile(store.has, [name for name, _ in STAGES]))
    docs = (
        store.read(completed_stages[-1])
        if completed_stages
        else read_corpus_table(spark, sf_dir)
    )
    for name, stage in STAGES[len(completed_stages) :]:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
