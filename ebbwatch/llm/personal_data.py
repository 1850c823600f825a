"""Detect and redact personal data (PII) using only Spark SQL functions, without a shuffle.

Email addresses, IP addresses, card numbers and international phone numbers that match strict rules
are always flagged. Looser patterns generate additional candidate spans, which may overlap. Boosted
trees score each candidate on format and context features, and a threshold calibrated per kind
determines whether it is accepted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import text_or_empty
from ebbwatch.llm.personal_formats import (
    RULE_BASED_FORMATS,
    CANDIDATE_GENERATORS,
    NON_PII_CUES,
    RuleBasedFormat,
    CandidateGenerator,
    luhn_remainder,
)
from ebbwatch.llm.spans import (
    count_matches,
    distance_to_keyword,
    let,
    find_matches,
    max_preceding_end,
    redacted,
)
from ebbwatch.llm.tree_sql import fit_boosted_sql, score_candidates
from ebbwatch.sources.scratch import materialize

RULE_BASED_KINDS = tuple(rule.kind for rule in RULE_BASED_FORMATS)
KINDS = (*RULE_BASED_KINDS, *(generator.kind for generator in CANDIDATE_GENERATORS))

# Text that does not match this pattern cannot match any PII format.
_PREFILTER_PATTERN = r"[0-9@:\[({]| (?:at|AT) [\w-]++(?:\.\w| dot | DOT )"
_THRESHOLDS = [step / 20 for step in range(1, 20)]
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class DetectorSettings:
    """Boosted tree hyperparameters and minimum precision per kind. `max_examples` caps training candidates."""

    n_trees: int = 12
    max_depth: int = 6
    rate: float = 0.5
    max_examples: int = 100_000
    min_precision: float = 0.95
    seed: int = 42


@dataclass(frozen=True)
class PersonalDataDetector:
    """PII detector that uses boosted trees compiled to SQL and a minimum score per candidate kind."""

    score_sql: str
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls, annotated: DataFrame, settings: DetectorSettings = DetectorSettings()
    ) -> "PersonalDataDetector":
        """Train on `text` and `truth`, an array of ground-truth (`start`, `end`) spans; null means no spans.

        A candidate is positive if it matches a ground-truth span exactly. Two thirds of the texts are
        used to fit the trees and the rest to calibrate the thresholds. Kinds that cannot reach the
        minimum precision are never flagged.
        """

        def matches_candidate(span: Column) -> Column:
            return (span["start"] == F.col("candidate.start")) & (
                span["end"] == F.col("candidate.end")
            )

        texts = materialize(annotated.select(text_or_empty().alias("text"), "truth"))
        candidates = materialize(
            texts.withColumn(
                "candidate", F.explode(_find_candidates(F.col("text")))
            ).select(
                "candidate",
                F.xxhash64("text").alias("draw"),
                F.coalesce(F.exists("truth", matches_candidate), F.lit(False)).alias(
                    "label"
                ),
            )
        )
        is_holdout = F.col("draw") % 3 == 0
        score_sql = fit_boosted_sql(
            candidates.filter(~is_holdout).select(
                "draw", "candidate.features", "label"
            ),
            settings.max_examples,
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.rate,
            seed=settings.seed,
        )
        # Score inside an array, as in `detect`: inlining the trees would exceed the JVM method size limit.
        scored = candidates.filter(is_holdout).select(
            "label", F.inline_outer(score_candidates("array(candidate)", score_sql))
        )
        return cls(score_sql, _calibrate_thresholds(scored, settings.min_precision))

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `spans` (`start`, `end`, `kind`, `score`) sorted by start, and `redacted` text.

        Rule-based matches are always kept, with score 1. Candidates nested in another span are dropped.
        Rows are processed independently. Null text has no spans and stays null.
        """
        return self._with_spans(docs.select("doc_id", "text")).select(
            "row.doc_id", "spans", "redacted"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with its kind, such as `[EMAIL]`, preserving all rows and columns."""
        redacted_row = F.col("row").withField("text", F.col("redacted"))
        return self._with_spans(docs).select(redacted_row.alias("row")).select("row.*")

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty()
        thresholds = F.create_map(
            *[
                F.lit(item)
                for kind in KINDS
                for item in (kind, self.thresholds.get(kind, _UNREACHABLE_THRESHOLD))
            ]
        )
        accepted = F.filter(
            score_candidates("found.proposals", self.score_sql),
            lambda span: span["score"] >= thresholds[span["kind"]],
        )
        rule_based_spans = F.concat(
            *[_find_rule_based_spans(text, rule) for rule in RULE_BASED_FORMATS]
        )
        matches = F.struct(
            rule_based_spans.alias("certain"), _find_candidates(text).alias("proposals")
        )
        spans = F.coalesce(
            _drop_nested_candidates(F.concat("found.certain", accepted)), F.array()
        )
        return (
            docs.select(
                F.struct("*").alias("row"),
                F.when(text.rlike(_PREFILTER_PATTERN), matches).alias("found"),
            )
            .select("row", spans.alias("spans"))
            .withColumn("redacted", redacted(F.col("row.text"), F.col("spans")))
        )


def _find_rule_based_spans(text: Column, rule: RuleBasedFormat) -> Column:
    valid_matches = F.filter(
        find_matches(text, rule.pattern), lambda match: rule.passes(match["value"])
    )
    return F.transform(
        valid_matches,
        lambda match: _build_span(match, rule.kind, F.lit(1.0).alias("score")),
    )


def _find_candidates(text: Column) -> Column:
    def generate_spans(generator: CandidateGenerator) -> Column:
        matches = find_matches(text, generator.pattern)
        return F.transform(
            matches,
            lambda match: _build_span(
                match, generator.kind, _features(match, generator)
            ),
        )

    return F.concat(*map(generate_spans, CANDIDATE_GENERATORS))


def _build_span(match: Column, kind: str, extra_field: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        extra_field,
    )


def _features(match: Column, generator: CandidateGenerator) -> Column:
    value = match["value"]
    left_context = match["before"]
    format_features = [
        F.lit(CANDIDATE_GENERATORS.index(generator)),
        F.length(value),
        *[
            count_matches(value, pattern)
            for pattern in ("[0-9]", "[A-Za-z]", " ", "-", r"\.", ":", r"[+@\[({]")
        ],
        F.length(F.regexp_extract(value, r"^\w*", 0)),
        F.length(F.regexp_extract(value, r"\w*$", 0)),
        luhn_remainder(value) == 0,
    ]
    context_features = [
        distance_to_keyword(left_context, generator.cues),
        distance_to_keyword(left_context, NON_PII_CUES),
        left_context.rlike(r"[0-9][ .:/-]\z"),
        match["after"].rlike("^[ .:/-][0-9]"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    ).alias("features")


def _calibrate_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Pick each kind's lowest-error threshold that meets `min_precision`; ties go to the closest to 0.5."""
    counts = (
        scored.withColumn("threshold", F.explode(F.lit(_THRESHOLDS)))
        .filter("score >= threshold")
        .groupBy("kind", "threshold")
        .agg(
            F.count_if("label").alias("right"),
            F.count_if(~F.col("label")).alias("wrong"),
        )
        .filter(F.col("right") >= min_precision * (F.col("right") + F.col("wrong")))
    )
    sort_key = F.struct(
        F.col("right") - F.col("wrong"), -F.abs(F.col("threshold") - 0.5), "threshold"
    )
    return dict(counts.groupBy("kind").agg(F.max_by("threshold", sort_key)).collect())


def _drop_nested_candidates(spans: Column) -> Column:
    """Sort spans by start and drop candidates nested inside another span."""

    def with_sort_keys(span: Column) -> Column:
        keys = (
            span["start"],
            -span["end"],
            ~span["kind"].isin(*RULE_BASED_KINDS),
            -span["score"],
        )
        return F.struct(
            *[key.alias(f"key_{index}") for index, key in enumerate(keys)],
            span.alias("span"),
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["kind"].isin(*RULE_BASED_KINDS)
            | (span["end"] > max_ends[i]),
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_keys))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            max_preceding_end(ordered), lambda max_ends: drop_nested(ordered, max_ends)
        ),
    )
