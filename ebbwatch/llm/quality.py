"""Document quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary word n-gram and word-shape n-gram features. Word shapes capture
all-caps text, symbol noise, tables and repeated words in any language. Features are scaled by their
log-count ratio between the classes, and a hinge-loss model is fitted by dual coordinate descent
(Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.fitting import logistic, minimise, select_by_g_test
from ebbwatch.llm.slices import map_text_column
from ebbwatch.llm.sparse import (
    N_FEATURES,
    SampleLimits,
    SparseRows,
    collect_labelled_sample,
)
from ebbwatch.llm.words import Words, hash_grams, mix_bits

KEEP_THRESHOLD = 0.3

_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3, 4)
_SHAPE_TAG = np.uint64(1)
_SAME_WORD_AGAIN = np.uint64(2)

# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "9". Other bytes are unchanged.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("9")


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    `cost` is the upper bound on the dual variables, and `smoothing` is added to each n-gram's counts.
    An n-gram is selected if its rate of good documents is `min_evidence` standard errors from the overall rate.
    The solver converges when no dual gradient exceeds `tolerance`, and raises after `max_epochs`.
    """

    cost: float = 0.1
    smoothing: float = 1.0
    min_evidence: float = 3.0
    tolerance: float = 0.05
    max_epochs: int = 2000
    n_folds: int = 3
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier: the log odds that a text is good are `bias` plus the `weights` of its n-grams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Train on a bounded sample of `labels`, which has `doc_id` and `quality` (1 is good) columns.

        With a single class or no labels, every text gets the same score: the smoothed positive rate.
        """
        labels = labels.select("doc_id", F.col("quality").alias("label"))
        features, targets = collect_labelled_sample(
            docs, labels, ngram_features, settings.sample, indicators=True
        )
        return cls.fit(features, targets > 0, settings)

    @classmethod
    def fit(
        cls, features: SparseRows, is_good: np.ndarray, settings: QualitySettings
    ) -> "QualityModel":
        """Fit one SVM per fold, average them, and calibrate with Platt scaling on the out-of-fold margins."""
        folds = np.arange(len(features)) % settings.n_folds
        weights = np.zeros(N_FEATURES)
        bias = 0.0
        margins = np.zeros(len(features))
        for fold in range(settings.n_folds):
            ratios = log_count_ratios(features, is_good, folds != fold, settings)
            scaled = features.scaled(ratios)
            fold_weights, fold_bias = fit_linear_svm(
                scaled, is_good, np.flatnonzero(folds != fold), settings
            )
            margins += (folds == fold) * (scaled.dot(fold_weights) + fold_bias)
            weights += fold_weights * ratios / settings.n_folds
            bias += fold_bias / settings.n_folds
        slope, intercept = _fit_platt_scaling(margins, is_good)
        return cls(slope * weights, slope * bias + intercept)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability that each text is good."""
        return logistic(
            ngram_features(texts, self.weights != 0).dot(self.weights) + self.bias
        )

    def score(self, text_col: str = "text") -> Column:
        """Score each full text from 0 to 1. Null and empty texts are scored from the bias alone."""
        return map_text_column(text_col, self.probabilities)

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, keeping all columns. Requires no shuffle."""
        return docs.filter(self.score() >= threshold)


def ngram_features(texts: pa.Array, wanted: np.ndarray | None = None) -> SparseRows:
    """Build binary n-gram features from ASCII-lowercased words and word shapes.

    If `wanted` is given, only those feature columns are included.
    """
    words = Words.of(pc.ascii_lower(texts))
    rows, word_hashes = words.rows(), words.hashes()
    shape_hashes = mix_bits(Words.of(_to_word_shapes(texts)).hashes() + _SHAPE_TAG)
    shape_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])
    ] = _SAME_WORD_AGAIN
    words_remaining = words.bounds[1:][rows] - np.arange(len(rows))
    ngrams = [
        (
            rows[words_remaining >= width],
            hash_grams(hashes, width)[words_remaining >= width],
        )
        for hashes, widths in ((word_hashes, _WORD_GRAMS), (shape_hashes, _SHAPE_GRAMS))
        for width in widths
    ]
    counts = SparseRows.tally(ngrams, len(texts), wanted)
    return SparseRows(counts.columns, np.ones_like(counts.values), counts.bounds)


def log_count_ratios(
    features: SparseRows,
    is_good: np.ndarray,
    train_mask: np.ndarray,
    settings: QualitySettings,
) -> np.ndarray:
    """Compute each n-gram's log-count ratio between good and bad rows, or 0 if it is not significant."""
    n_good = (train_mask & is_good).sum()
    n_bad = (train_mask & ~is_good).sum()
    good_counts = features.rows_with(train_mask & is_good)
    bad_counts = features.rows_with(train_mask & ~is_good)
    selected = select_by_g_test(
        good_counts, bad_counts, n_good, n_bad, settings.min_evidence
    )
    good_rates = (good_counts[selected] + settings.smoothing) / (
        n_good + settings.smoothing
    )
    bad_rates = (bad_counts[selected] + settings.smoothing) / (
        n_bad + settings.smoothing
    )
    ratios = np.zeros(N_FEATURES)
    ratios[selected] = np.log(good_rates / bad_rates)
    return ratios


def fit_linear_svm(
    features: SparseRows,
    is_positive: np.ndarray,
    train_rows: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus `cost` times the hinge loss.

    Each epoch updates, in random order, the rows whose dual variable is not yet optimal.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    hessian_diag = features.row_sums(features.values**2) + 1
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        gradients = signs * (features.dot(weights) + bias) - 1
        can_update = np.where(gradients < 0, duals < settings.cost, duals > 0)
        violators = train_rows[
            (can_update & (np.abs(gradients) > settings.tolerance))[train_rows]
        ]
        if not len(violators):
            return weights, bias
        for row in rng.permutation(violators):
            entries = slice(features.bounds[row], features.bounds[row + 1])
            columns = features.columns[entries]
            values = features.values[entries]
            gradient = signs[row] * (weights[columns] @ values + bias) - 1
            new_dual = min(
                max(duals[row] - gradient / hessian_diag[row], 0.0), settings.cost
            )
            step, duals[row] = (new_dual - duals[row]) * signs[row], new_dual
            weights[columns] += step * values
            bias += step
    raise RuntimeError(
        f"dual coordinate descent did not converge in {settings.max_epochs} epochs"
    )


def _to_word_shapes(texts: pa.Array) -> pa.Array:
    """Replace each byte with its shape character and collapse consecutive duplicates."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    shapes = _SHAPE_OF_BYTE.take(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    )
    is_run_start = np.ones(len(shapes) + 1, bool)
    is_run_start[1:-1] = shapes[1:] != shapes[:-1]
    is_run_start[offsets - offsets[0]] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    new_offsets = np.searchsorted(run_starts, offsets - offsets[0])
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(shapes[run_starts])
    )


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to the margins using Platt's smoothed targets; return its slope and intercept."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] * margins + params[1]
        errors = logistic(log_odds) - targets
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum(), np.array(
            [errors @ margins, errors.sum()]
        )

    return tuple(minimise(loss_and_gradient, np.array([1.0, 0.0])))
