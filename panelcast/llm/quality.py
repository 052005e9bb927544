"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This gives
fixed-size normal equations that are summed across partitions, so the model trains on every
labelled row without collecting any to the driver.
"""

import math
import string
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, get, stddev_pop

from panelcast.llm.documents import map_text
from panelcast.llm.staging import ScratchDirectory
from panelcast.tasks import apply_batch_udf, sum_over_batches

# Byte classes whose proportions are used as features. Non-ASCII bytes count as lowercase letters.
_PROSE_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "emphatic_marks": b"!?",
    "symbols": "".join(
        set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?")
    ).encode(),
}
_BYTE_CLASS_MASKS = np.array(
    [np.bincount(list(chars), minlength=256) for chars in _BYTE_CLASSES.values()]
)

STATISTICS = (
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_triples",
    "repeated_lines",
    "unfinished_lines",
    "log_words",
)

# Histogram grid for ridge scores, which cluster around 0 and 1. Outliers fall in the end bins.
_SCORE_GRID = np.linspace(-0.5, 1.5, 1001)


def text_statistics(text: str) -> np.ndarray:
    """Compute the features in ``STATISTICS``: ratios over the whole text, then log word count."""
    data = text.encode()
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )

    words = np.fromiter(map(crc32, data.lower().split()), np.uint64)
    repeats = np.unique_counts(words).counts - 1
    trigrams = np.sort((words[:-2] << 32) ^ (words[1:-1] << 16) ^ words[2:])
    repetition_counts = [
        repeats.sum(),
        repeats.max(initial=0),
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    ]

    lines = list(filter(None, map(bytes.strip, data.splitlines())))
    line_counts = [
        len(lines) - len(set(lines)),
        sum(line[-1] not in b'.!?"' for line in lines),
    ]

    count_groups = (
        (class_counts, data),
        (repetition_counts, words),
        (line_counts, lines),
    )
    ratios = [np.divide(counts, max(len(items), 1)) for counts, items in count_groups]
    return np.concatenate([*ratios, [math.log1p(len(words))]])


def statistics(column: Column | str = "text") -> Column:
    """Apply ``text_statistics`` to a text column, returning an array column."""
    return map_text(text_statistics, "array<double>", column)


def _as_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, feature_count: int, seed: int) -> Self:
        """Sample ``feature_count`` features for a kernel with the given per-input bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.cos(inputs @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing means to ordered bins with the pool adjacent violators algorithm."""
    pools = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(
        [
            total / count
            for total, count, num_bins in pools
            for _ in range(int(num_bins))
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is high quality from its statistics."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        feature_count: int = 384,
        kernel_width: float = 5.0,
        penalty: float = 0.03,
        seed: int = 0,
    ) -> Self:
        """Train on documents (``doc_id``, ``statistics``) and labels (``doc_id``, ``label``).

        ``kernel_width`` is in standard deviations computed over all documents. Null labels and ids
        are ignored, and multiple labels for an id are averaged. With no labels, every score is 0.5.
        """
        targets = (
            labels.dropna(subset="label")
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        with ScratchDirectory(doc_stats.sparkSession) as scratch:
            joined = doc_stats.select("doc_id", "statistics").join(
                targets, "doc_id", "left"
            )
            staged = scratch.stage(joined.drop("doc_id"))
            stddev_exprs = [
                stddev_pop(get("statistics", i)) for i in range(len(STATISTICS))
            ]
            base_rate, *stddevs = staged.agg(avg("label"), *stddev_exprs).first()

            bandwidths = kernel_width * np.array(
                [max(stddev or 0, 0.01) for stddev in stddevs]
            )
            feature_map = FourierFeatures.draw(bandwidths, feature_count, seed)
            if base_rate is None:
                return cls(
                    feature_map,
                    np.zeros(feature_count),
                    0.5,
                    np.zeros(1),
                    np.full(1, 0.5),
                )

            train_df = staged.dropna(subset="label")
            gram_inverse, weights = _solve_ridge(
                train_df, feature_map, base_rate, penalty
            )
            calibration_curve = _calibrate(
                train_df, feature_map, base_rate, gram_inverse, weights
            )
        return cls(feature_map, weights, base_rate, *calibration_curve)

    def score(self, stats_col: Column | str) -> Column:
        """Compute the quality score from a ``statistics`` column. Empty texts are also scored."""

        def score_batch(arrays: pa.Array) -> list[float]:
            raw_scores = (
                self.base_rate + self.features(_as_matrix(arrays)) @ self.weights
            )
            # Round away floating-point noise that depends on summation order.
            return (
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
                .round(6)
                .tolist()
            )

        return apply_batch_udf(score_batch, "double", stats_col)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged and without a shuffle."""
        return docs.filter(self.score(statistics()) >= min_score)


def _solve_ridge(
    train_df: DataFrame, feature_map: FourierFeatures, base_rate: float, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse of the regularized Gram matrix and the weights fit to centred labels."""

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(_as_matrix(batch["statistics"]))
        return features.T @ np.column_stack(
            [features, batch["label"].to_numpy() - base_rate]
        )

    feature_count = len(feature_map.phases)
    sums = sum_over_batches(
        train_df, compute_normal_equations, (feature_count, feature_count + 1)
    )
    gram_inverse = np.linalg.inv(sums[:, :-1] + penalty * np.eye(feature_count))
    return gram_inverse, gram_inverse @ sums[:, -1]


def _calibrate(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve, returning ridge scores and their probabilities.

    Uses each example's leave-one-out score, derived from its leverage. This avoids in-sample bias
    without needing a holdout set.
    """

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(_as_matrix(batch["statistics"]))
        labels = batch["label"].to_numpy()
        leverage = ((features @ gram_inverse) * features).sum(axis=1)
        loo_scores = labels - (labels - base_rate - features @ weights) / (1 - leverage)
        bins = np.searchsorted(_SCORE_GRID[:-1], loo_scores)
        return np.array(
            [np.bincount(bins, values, len(_SCORE_GRID)) for values in (labels, None)]
        )

    label_sums, counts = sum_over_batches(
        train_df, compute_histograms, (2, len(_SCORE_GRID))
    )
    return _SCORE_GRID[counts > 0], fit_isotonic(
        label_sums[counts > 0], counts[counts > 0]
    )
