"""A toxicity classifier: a convolutional network over hashed words, calibrated by language.

Max pooling is global, so a toxic word has the same effect regardless of document length.
Scores depend only on the text. Language is inferred by clustering letter frequencies, so missing
or incorrect metadata cannot change a prediction.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, get, xxhash64
from xxhash import xxh3_64_intdigest

from panelcast.functions.literals import constant, create_local_df
from panelcast.llm.convnet import ConvNet, split_into_windows
from panelcast.llm.documents import map_text
from panelcast.llm.sampling import SampleBound
from panelcast.llm.staging import stage
from panelcast.tasks import sum_over_batches

_WORD_PATTERN = re.compile(r"\w+")

# Word prefixes (stems) are embedded too, so that unseen inflections are recognised.
_STEM_LENGTHS = (4, 5, 6)
_STEM_FACTORS = np.array(
    [
        [
            xxh3_64_intdigest(f"{length}:{pos}") * (pos < length)
            for length in _STEM_LENGTHS
        ]
        for pos in range(max(_STEM_LENGTHS))
    ],
    np.uint64,
)

# Each word hash and stem length has its own part of the embedding table. The parts store their log
# odds ratios in these dimensions, so that filters can weight a word separately from its stems.
_EVIDENCE_COMPONENTS = np.array([0, 0, 1, 2, 3])
_ROWS_PER_PART = 100_003
_EMBEDDING_ROWS = _ROWS_PER_PART * len(_EVIDENCE_COMPONENTS)
_EMBEDDING_SIZE = 8
_FILTER_WIDTHS = (1, 2, 3)
_WINDOW_WORDS = 32
_TEXTS_PER_STEP = 32

# Additive smoothing: the pseudocount of toxic texts, scaled proportionally for clean texts.
_SMOOTHING_TEXTS = 2

# One in this many labelled rows is held out from training to reserve data for calibration.
_HOLDOUT_ONE_IN = 10

# Bin edges for the margin histograms, also used as the candidate thresholds.
_MARGINS = np.linspace(-16, 16, 641)


def _word_windows(text: str) -> np.ndarray:
    """Return windows of embedding indices. Two hashes per word limit the impact of collisions."""
    words = _WORD_PATTERN.findall(text.lower())
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    code_points = np.array(words, f"U{len(_STEM_FACTORS)}").view(np.uint32)
    stems = code_points.reshape(-1, len(_STEM_FACTORS)) @ _STEM_FACTORS
    indices = (np.column_stack([hashes, hashes >> 32, stems]) % _ROWS_PER_PART).astype(
        np.int32
    )
    indices += np.arange(0, _EMBEDDING_ROWS, _ROWS_PER_PART)
    return split_into_windows(indices, _WINDOW_WORDS, max(_FILTER_WIDTHS) - 1)


def _letter_frequency_vector(text: str) -> np.ndarray:
    """Return the square roots of the a-z and non-ASCII byte frequencies as a unit vector."""
    counts = np.bincount(np.frombuffer(text.lower().encode(), np.uint8), minlength=256)
    letter_counts = np.concatenate([counts[ord("a") : ord("z") + 1], counts[128:]])
    return np.sqrt(letter_counts / max(letter_counts.sum(), 1))


def _cluster_languages(
    profiles: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centroids of several spherical k-means runs. A language may span clusters."""

    def run_kmeans(centroids: np.ndarray) -> np.ndarray:
        for _ in range(15):
            sums = np.eye(k)[(profiles @ centroids.T).argmax(axis=1)].T @ profiles
            centroids = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1e-9
            )
        return centroids

    runs = [run_kmeans(rng.choice(profiles, k)) for _ in range(8)]
    return max(runs, key=lambda centroids: (profiles @ centroids.T).max(axis=1).sum())


class _LogOddsRatios:
    """Smoothed log odds ratio of each embedding index occurring in toxic versus clean texts.

    Max pooling passes a gradient to one word per filter, so a randomly initialised network would
    need many more labels to find the few informative words. One dimension of every embedding is
    therefore set to this count-based feature; the others are learned.
    """

    def __init__(self, examples: Sequence[np.ndarray], labels: np.ndarray):
        self._rows = list(map(np.unique, examples))
        self._labels = labels
        self._texts_with = np.zeros((2, _EMBEDDING_ROWS))
        self._count(range(len(labels)), +1)

    def of_rows(self, indices: np.ndarray) -> np.ndarray:
        """Return the log odds ratios at ``indices``, with padding and negative values set to 0."""
        doc_freqs = self._texts_with[:, indices] / np.bincount(self._labels)[:, None]
        clean, toxic = doc_freqs + _SMOOTHING_TEXTS / self._labels.sum()
        return np.maximum(np.log(toxic / clean), 0) * (indices > 0)

    def apart_from(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' embedding indices and log odds ratios, with those texts held out."""
        text_ids = np.unique(text_ids)
        indices = np.concatenate([self._rows[text_id] for text_id in text_ids])
        self._count(text_ids, -1)
        log_odds = self.of_rows(indices)
        self._count(text_ids, +1)
        return indices, log_odds

    def _count(self, text_ids: Iterable[int], delta: int) -> None:
        for text_id in text_ids:
            self._texts_with[self._labels[text_id], self._rows[text_id]] += delta


@dataclass(frozen=True)
class ToxicityNetwork:
    """Predicts a text's ``margin`` (the log odds of being toxic) and ``language`` cluster."""

    network: ConvNet
    language_centres: np.ndarray

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        labels: Sequence[int],
        languages: int = 8,
        filters_per_width: int = 8,
        steps: int = 300,
        seed: int = 0,
    ) -> Self:
        """Train on class-balanced batches. If either class is missing, the margin is constant."""
        rng, labels = np.random.default_rng(seed), np.array(labels, int)
        embeddings = np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
        network = ConvNet.start(embeddings, _FILTER_WIDTHS, filters_per_width, 2, rng)
        if labels.all() or not labels.any():
            network.output_bias[int(labels.any())] = _MARGINS[-1]
            return cls(network, _letter_frequency_vector("")[None])

        examples = list(map(_word_windows, texts))
        log_odds = _LogOddsRatios(examples, labels)
        by_class = [np.flatnonzero(labels == label) for label in (0, 1)]

        def set_log_odds(indices: np.ndarray, values: np.ndarray) -> None:
            network.embeddings[
                indices, _EVIDENCE_COMPONENTS[indices // _ROWS_PER_PART]
            ] = values

        def sample_batches(
            num_batches: int,
        ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
            for _ in range(num_batches):
                text_ids = np.ravel(
                    [rng.choice(ids, _TEXTS_PER_STEP // 2) for ids in by_class]
                )
                set_log_odds(*log_odds.apart_from(text_ids))
                yield [examples[text_id] for text_id in text_ids], labels[text_ids]

        network.train(
            sample_batches(steps - steps // 5), rate=0.02, embedding_rate=0.002
        )
        network.train(sample_batches(steps // 5), rate=0.002, embedding_rate=0.002)
        all_indices = np.arange(_EMBEDDING_ROWS)
        set_log_odds(all_indices, log_odds.of_rows(all_indices))
        profiles = np.array(list(map(_letter_frequency_vector, texts)))
        return cls(network, _cluster_languages(profiles, languages, rng))

    def judge(self, text: str) -> tuple[float, int]:
        """Return the margin and language cluster of the full text."""
        clean, toxic = self.network.logits(
            self.network.peaks(_word_windows(text)).max(axis=0)
        )
        return float(toxic - clean), int(
            (self.language_centres @ _letter_frequency_vector(text)).argmax()
        )

    def judge_all(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin`` and ``language`` per row. Broadcasts 16 MB of weights."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "margin double, language int"
        prediction = map_text(
            lambda text: broadcast_model.value.judge(text), schema, "text"
        )
        return docs.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )


def calibrate(
    holdout_df: DataFrame, num_languages: int, toxic_share: float
) -> list[float]:
    """Return the margin threshold for each language, above which a text is classified as toxic.

    ``holdout_df`` has the ``margin``, ``language`` and ``label`` of rows not used in training,
    which are reweighted to match the overall ``toxic_share``. The threshold minimises a smoothed
    error count, which is robust to a few mislabelled rows. With little data it stays near the
    margin that corrects for training on class-balanced batches.
    """
    shape = (2, num_languages, len(_MARGINS))

    def bin_margins(batch: pa.RecordBatch) -> np.ndarray:
        bins = np.searchsorted(_MARGINS[:-1], batch["margin"].to_numpy())
        counts = np.zeros(shape)
        np.add.at(
            counts, (batch["label"].to_numpy(), batch["language"].to_numpy(), bins), 1
        )
        return counts

    counts = sum_over_batches(
        holdout_df.select("margin", "language", "label"), bin_margins, shape
    )
    class_priors = np.array([1 - toxic_share, toxic_share])
    totals = counts.sum(axis=(1, 2))
    weights = class_priors * (totals / class_priors).min() / np.maximum(totals, 1)
    clean, toxic = counts * weights[:, None, None]

    flagged = 1 / (1 + np.exp(_MARGINS - _MARGINS[:, None]))
    penalty = (_MARGINS - math.log(class_priors[0] / class_priors[1])) ** 2 / 2
    return _MARGINS[
        (clean @ flagged + toxic @ (1 - flagged) + penalty).argmin(axis=1)
    ].tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with a decision threshold for each language cluster."""

    network: ToxicityNetwork
    thresholds: Sequence[float]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: SampleBound = SampleBound(6_000, 24),
        **settings,
    ) -> tuple[Self, DataFrame]:
        """Fit on ``labels`` (``doc_id``, ``label`` 0 or 1), and ``score`` all of ``docs``.

        The network is trained on a bounded ``sample``. Thresholds are calibrated on the remaining
        labelled rows, in the same pass that scores the corpus. Null labels are ignored, and an id
        with conflicting labels counts as toxic. Without toxic examples, nothing is flagged.
        """
        labels_df = labels.dropna(subset="label").groupBy("doc_id")
        labels_df = labels_df.agg(F.max("label").cast("int").alias("label"))
        rows = sample.draw(
            docs, labels_df.filter(xxhash64("doc_id") % _HOLDOUT_ONE_IN != 0)
        )
        network = ToxicityNetwork.train(
            rows["text"].to_pylist(), rows["label"].to_pylist(), **settings
        )

        margins_df = stage(network.judge_all(docs))
        train_ids = create_local_df(
            docs.sparkSession, zip(rows["doc_id"].to_pylist()), "doc_id long"
        )
        holdout_df = labels_df.join(broadcast(train_ids), "doc_id", "left_anti")
        toxic, labelled = labels_df.agg(count_if(col("label") == 1), count("*")).first()
        languages = len(network.language_centres)
        toxic_share = (toxic + 1) / (labelled + 2)
        model = cls(
            network,
            calibrate(margins_df.join(holdout_df, "doc_id"), languages, toxic_share),
        )
        return model, margins_df.withColumn("score", model._calibrated())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin``, ``language`` and a ``score`` from 0 to 1 for each row.

        The score is 0.5 at the threshold for the text's language. Empty texts are also scored.
        """
        return self.network.judge_all(docs).withColumn("score", self._calibrated())

    def _calibrated(self) -> Column:
        threshold = get(constant(list(self.thresholds), "array<double>"), "language")
        return 1 / (1 + exp(threshold - col("margin")))
