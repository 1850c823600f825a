"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes full tables and untruncated texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.contamination import find_benchmark_overlap
from ebbwatch.llm.mixing import cycling_weights, plan_mix
from ebbwatch.llm.near_duplicates import find_near_duplicate_groups
from ebbwatch.llm.personal_data import RULE_BASED_KINDS, KINDS, PersonalDataDetector
from ebbwatch.llm.personal_formats import generate_synthetic_examples
from ebbwatch.llm.quality import KEEP_THRESHOLD, QualityModel
from ebbwatch.llm.repeated_spans import remove_repeated_spans
from ebbwatch.llm.sparse import is_held_out
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.llm.url_rules import ALLOW, BLOCK, apply_url_rules, rule_table
from ebbwatch.sources.tables import table_path

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, such as `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier 20-grams, and hash the remaining text."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir), keep_spacing=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document, with source weights cycling through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, cycling_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    model = QualityModel.train(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 (clean) to 3 and flag whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    model = ToxicityModel.train_on_flags(docs, training_labels(spark, data_dir))
    return model.grade(docs).withColumn("held_out", is_held_out())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a hash of the rule-based matches."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    detector = PersonalDataDetector.train(generate_synthetic_examples(spark))
    return detector.detect(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ],
        F.sha2(
            format_spans(F.concat(*map(filter_by_kind, RULE_BASED_KINDS))), 256
        ).alias("base_sha256"),
        format_spans(F.concat(*map(filter_by_kind, KINDS))).alias("spans"),
    )
