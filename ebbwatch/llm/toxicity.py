"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps each text to a latent severity, and ordered thresholds divide that scale into
grades starting at 0 (clean): P(grade > k) = logistic(latent - thresholds[k]). Features are the square
roots of relative word and stem frequencies, so length alone does not increase a text's score.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.fitting import logistic, minimise, select_by_g_test
from ebbwatch.llm.frames import select_texts
from ebbwatch.llm.slices import map_slices
from ebbwatch.llm.sparse import (
    N_FEATURES,
    SampleLimits,
    SparseRows,
    collect_labelled_sample,
)
from ebbwatch.llm.words import Words, hash_strings, mix_bits

_STEM_LETTERS = 4
_SCORES_SCHEMA = "doc_id long, expected_severity double, grade int, toxic_probability double, toxic boolean"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    `penalty` is the L2 regularization strength, applied to half the sum of squared weights. A feature is
    selected if it is `min_evidence` standard errors more frequent in toxic documents.
    """

    penalty: float = 0.01
    min_evidence: float = 3.0
    n_folds: int = 5
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model with shared hashed-feature `weights` and increasing `thresholds`, one per grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on a size-limited sample of `labels`, a DataFrame of `doc_id` and `grade` (0 is clean).

        If there are no toxic labels, the model classifies every document as clean.
        """
        labels = labels.select("doc_id", F.col("grade").alias("label"))
        return cls.fit(
            *collect_labelled_sample(docs, labels, word_features, settings.sample),
            settings
        )

    @classmethod
    def train_on_flags(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_grade: int = 3,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Like `train`, but for `labels` with only a binary `toxic` flag (0 or 1).

        Flagged documents are split into quantiles, graded 1 to `max_grade`, by their density of words
        associated with toxicity.
        """
        labels = labels.select("doc_id", F.col("toxic").alias("label"))
        features, flags = collect_labelled_sample(
            docs, labels, word_features, settings.sample
        )
        return cls.fit(
            features,
            grade_by_density(features, flags > 0, max_grade, settings),
            settings,
        )

    @classmethod
    def fit(
        cls, features: SparseRows, grades: np.ndarray, settings: ToxicitySettings
    ) -> "ToxicityModel":
        """Fit one regression per fold on features scaled by their log-count ratios, and average the weights.

        The overall scale and the thresholds are then calibrated on out-of-fold latent severities,
        because in-sample scores overstate the separation between grades.
        """
        if (grades < 0).any():
            raise ValueError("grades start at 0")
        folds = np.arange(len(features)) % settings.n_folds
        weights = np.zeros(N_FEATURES)
        latent = np.zeros(len(features))
        for fold in range(settings.n_folds):
            log_ratios = _marker_log_ratios(
                features, grades > 0, folds != fold, settings
            )
            scaled = features.scaled(log_ratios)
            coefs, _ = fit_ordinal_regression(
                scaled.only_rows(folds != fold), grades[folds != fold], settings.penalty
            )
            latent += (folds == fold) * scaled.dot(coefs)
            weights += coefs * log_ratios / settings.n_folds
        latent_feature = SparseRows(
            np.zeros(len(latent), int), latent, np.arange(len(latent) + 1)
        )
        scale, thresholds = fit_ordinal_regression(
            latent_feature, grades, settings.penalty
        )
        return cls(scale[0] * weights, thresholds)

    def exceedances(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) for each text and each grade k below the maximum."""
        latent = word_features(texts, self.weights != 0).dot(self.weights)
        return logistic(latent[:, None] - self.thresholds)

    def grade(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `expected_severity`, the median `grade`, `toxic_probability` and `toxic` per row.

        A row is toxic if its median grade is above 0. Rows are scored independently on their full text,
        without a shuffle. Null and empty texts have latent severity 0.
        """

        def score_batch(batch: pa.RecordBatch) -> tuple:
            exceedance_probs = self.exceedances(batch["text"])
            grades = (exceedance_probs > 0.5).sum(axis=1)
            return (
                batch["doc_id"],
                exceedance_probs.sum(axis=1),
                grades,
                exceedance_probs[:, 0],
                grades > 0,
            )

        return map_slices(select_texts(docs), score_batch, _SCORES_SCHEMA)


def word_features(texts: pa.Array, wanted: np.ndarray | None = None) -> SparseRows:
    """Extract hashed word and stem features after lowercasing and stripping surrounding punctuation.

    `wanted` is an optional boolean mask of the feature columns to keep.
    """
    words = Words.of(texts)
    terms = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    stems = mix_bits(hash_strings(pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS)))
    rows = words.rows()
    counts = SparseRows.tally(
        [(rows, part[words.codes]) for part in (hash_strings(terms), stems)],
        len(texts),
        wanted,
    )
    frequencies = counts.values / counts.per_entry(words.counts)
    return SparseRows(
        counts.columns, np.sqrt(frequencies, dtype=np.float32), counts.bounds
    )


def grade_by_density(
    features: SparseRows,
    is_toxic: np.ndarray,
    max_grade: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Assign grade 0 to clean rows, and grades 1 to `max_grade` to toxic rows by their toxic word density."""
    log_ratios = _marker_log_ratios(
        features, is_toxic, np.ones_like(is_toxic), settings
    )
    densities = SparseRows(features.columns, features.values**2, features.bounds).dot(
        log_ratios
    )
    sorted_densities = np.sort(densities[is_toxic])
    return is_toxic * (
        1
        + max_grade
        * np.searchsorted(sorted_densities, densities)
        // max(1, len(sorted_densities))
    )


def fit_ordinal_regression(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and thresholds. Softplus increments keep the thresholds ordered."""
    active, columns = np.unique(features.columns, return_inverse=True)
    n_thresholds = grades.max(initial=1)

    def to_thresholds(raw: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(raw[0], np.logaddexp(0, raw[1:])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw, weights = np.split(params, [n_thresholds])
        cutpoints = np.concatenate([[-np.inf], to_thresholds(raw), [np.inf]])
        latent = features.row_sums(features.values * weights[columns])
        low = cutpoints[grades] - latent
        high = cutpoints[grades + 1] - latent
        gap = np.maximum(-np.expm1(low - high), np.finfo(float).eps)
        d_low = logistic(low) + (1 - gap) / gap
        d_high = -logistic(-high) - (1 - gap) / gap
        d_cutpoints = np.bincount(grades, d_low, len(cutpoints)) + np.bincount(
            grades + 1, d_high, len(cutpoints)
        )
        d_raw = np.cumsum(d_cutpoints[-2:0:-1])[::-1] * np.append(1, logistic(raw[1:]))
        d_weights = np.bincount(
            columns, features.values * features.per_entry(-d_low - d_high), len(active)
        )
        loss = (np.logaddexp(0, low) + np.logaddexp(0, -high) - np.log(gap)).sum()
        return (
            loss + penalty / 2 * (params @ params),
            np.append(d_raw, d_weights) + penalty * params,
        )

    raw, coefs = np.split(
        minimise(loss_and_gradient, np.zeros(n_thresholds + len(active))),
        [n_thresholds],
    )
    weights = np.zeros(N_FEATURES)
    weights[active] = coefs
    return weights, to_thresholds(raw)


def _marker_log_ratios(
    features: SparseRows,
    is_toxic: np.ndarray,
    row_mask: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return each feature's toxic-to-clean log-count ratio over the rows selected by `row_mask`.

    Features that are not significantly more frequent in toxic rows get 0.
    """
    toxic_counts = features.rows_with(row_mask & is_toxic)
    clean_counts = features.rows_with(row_mask & ~is_toxic)
    n_toxic = toxic_counts.sum()
    n_clean = clean_counts.sum()
    significant = select_by_g_test(
        toxic_counts, clean_counts, n_toxic, n_clean, settings.min_evidence
    )
    expected_counts = clean_counts[significant] * (n_toxic / max(1, n_clean))
    log_ratios = np.zeros(N_FEATURES)
    log_ratios[significant] = np.maximum(
        0, np.log((toxic_counts[significant] + 1) / (expected_counts + 1))
    )
    return log_ratios
