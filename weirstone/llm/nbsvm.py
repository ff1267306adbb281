"""A support vector machine over binary n-gram features scaled by naive Bayes ratios (Wang and Manning, 2012)."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from weirstone.llm.arrays import (
    GOLDEN,
    MIX_SECOND,
    flatten_bytes,
    hash_spans,
    hash_windows,
    is_whitespace,
    mix64,
    parent_indices,
    find_run_starts,
    iter_row_slices,
    valid_window_mask,
    find_word_spans,
)
from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters for the classifier.

    Labelled documents are sampled in a deterministic pseudo-random order, up to ``max_examples`` documents and
    ``max_indicators`` n-grams in total. ``min_documents`` is an n-gram's minimum document frequency in the sample.
    ``cost`` weights the hinge loss against the L2 penalty. Coordinate descent stops when no dual gradient exceeds
    ``tolerance``, or after ``max_epochs``. Scores are calibrated by ``folds``-fold cross-validation.
    """

    max_examples: int = 16_000
    max_indicators: int = 30_000_000
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.1
    max_epochs: int = 40
    folds: int = 3


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-gram features of each text as a flat array with offsets.

    The features are word unigrams and bigrams, word shape 1-, 2- and 4-grams, each shape crossed with its bucketed
    relative frequency, and the bucketed word count, which ensures that even an empty text has a feature.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = find_word_spans(~is_whitespace(data), offsets)
    words = hash_spans(data, starts, ends)
    word_rows = parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    shapes = _word_shapes(
        data[starts],
        data[ends - 1],
        (words[1:] == words[:-1]) & valid_window_mask(word_rows, 2),
    )
    key_arrays = [
        _pack_feature_keys(
            np.arange(len(texts)), mix64(_log2_bucket(word_counts) + GOLDEN)
        )
    ]
    for tokens, width in ((words, 1), (words, 2), (shapes, 2), (shapes, 4)):
        valid_windows = np.flatnonzero(valid_window_mask(word_rows, width))
        key_arrays.append(
            _pack_feature_keys(
                word_rows[valid_windows], hash_windows(tokens, width)[valid_windows]
            )
        )
    shape_keys, shape_counts = np.unique(
        _pack_feature_keys(word_rows, shapes), return_counts=True
    )
    shape_rows = shape_keys >> FEATURE_BITS
    shape_freqs = (shape_keys % NUM_FEATURES).view(np.uint64) + (
        _log2_bucket(word_counts[shape_rows] // shape_counts) << FEATURE_BITS
    )
    keys = np.sort(
        np.concatenate(
            [
                *key_arrays,
                shape_keys,
                _pack_feature_keys(shape_rows, mix64(shape_freqs)),
            ]
        )
    )
    keys = keys[find_run_starts(keys)]
    return (keys & (NUM_FEATURES - 1)).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def _word_shapes(
    first_bytes: np.ndarray, last_bytes: np.ndarray, is_repeat: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte (letters and digits by class) and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for low, high in (b"az", b"AZ", b"09"):
        char_classes[low : high + 1] = low
    char_classes[0x80:] = ord("a")
    shapes = (char_classes[first_bytes] << 9) | (char_classes[last_bytes] << 1)
    shapes[1:] |= is_repeat
    return mix64(shapes + MIX_SECOND)


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint64)


def _pack_feature_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (rows << FEATURE_BITS) | (hashes >> (64 - FEATURE_BITS)).view(np.int64)


@dataclass(frozen=True)
class Classifier:
    """A fixed-size linear model over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def to_bytes(self) -> bytes:
        """Serialise the model to a compressed NumPy archive for storage or transfer."""
        archive = io.BytesIO()
        np.savez_compressed(
            archive, ratios=self.ratios, weights=self.weights, bias=self.bias
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        with np.load(io.BytesIO(content)) as archive:
            return cls(archive["ratios"], archive["weights"], float(archive["bias"]))

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return (
            np.add.reduceat(values * self.weights[features], offsets[:-1])
            / np.maximum(norms, 1e-12)
            + self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = [
            self.margins(*extract_features(texts[rows]))
            for rows in iter_row_slices(texts)
        ]
        return _sigmoid(np.concatenate([np.zeros(0), *margins]))


def fit(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, training: TrainingSettings
) -> Classifier:
    """Fit a classifier on each example's feature indices, calibrated so that its margins are log-odds."""
    all_rows = np.arange(len(examples))
    out_of_fold_margins = np.zeros(len(examples))
    # Stratify: round-robin assignment within each class spreads the minority class evenly across folds.
    fold_ids = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % training.folds
    )
    for fold in range(training.folds):
        train_rows = all_rows[fold_ids != fold]
        model = fit_svm(
            [examples[row] for row in train_rows], is_positive[train_rows], training
        )
        for row in all_rows[fold_ids == fold]:
            out_of_fold_margins[row] = model.margins(
                examples[row], np.array([0, len(examples[row])])
            )[0]
    model = fit_svm(examples, is_positive, training)
    slope, intercept = _calibrate(out_of_fold_margins, is_positive)
    return Classifier(
        model.ratios,
        (slope * model.weights).astype(np.float32),
        float(slope * model.bias + intercept),
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, training: TrainingSettings
) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed frequency in positive versus negative texts."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for features, label in zip(examples, is_positive, strict=True):
        counts[int(label), features] += 1
    is_frequent = counts.sum(axis=0) >= training.min_documents
    # Smooth in proportion to class size so that an n-gram equally frequent in both classes scores zero.
    totals = counts[:, is_frequent].sum(axis=1, keepdims=True, dtype=np.float64) + 1
    rates = counts / totals + 2 * training.smoothing / totals.sum()
    return np.where(is_frequent, np.log(rates[1] / rates[0]), 0).astype(np.float32)


def fit_svm(
    examples: Sequence[np.ndarray], is_positive: np.ndarray, training: TrainingSettings
) -> Classifier:
    """Minimise the regularised hinge loss by dual coordinate descent with shrinking (Hsieh et al., 2008).

    The bias is learned as the weight of an extra constant feature with value 1.
    """
    ratios = log_count_ratios(examples, is_positive, training)
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    all_rows = active_rows = np.arange(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_grad, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features, sign, dual = (
                examples[row],
                1.0 if is_positive[row] else -1.0,
                duals[row],
            )
            values = ratios.take(features) / max(norms[row], 1e-12)
            grad = sign * (float(weights.take(features) @ values) + bias) - 1
            new_dual = min(
                max(dual - grad / (1 + (norms[row] > 0)), 0.0), training.cost
            )
            if new_dual != dual:
                weights[features] += sign * (new_dual - dual) * values
                bias, duals[row], max_grad = (
                    bias + sign * (new_dual - dual),
                    new_dual,
                    max(max_grad, abs(grad)),
                )
                updated_rows.append(row)
        if max_grad <= training.tolerance and active_rows is all_rows:
            break
        active_rows = all_rows if max_grad <= training.tolerance else updated_rows
    return Classifier(ratios, weights, bias)


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling by damped Newton steps. A weak prior (slope 2, intercept 0) handles underdetermined fits."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    l2_penalty = 0.1
    coefficients = prior = np.array([2.0, 0.0])
    for _ in range(100):
        probabilities = _sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (probabilities - targets) + l2_penalty * (coefficients - prior),
        )
        coefficients = coefficients - step / (1 + np.linalg.norm(step))
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
