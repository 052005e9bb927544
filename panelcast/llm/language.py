"""Language identification with a byte-level convolutional network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelcast.llm.convnet import ConvNet, split_into_windows, softmax
from panelcast.llm.documents import text_of
from panelcast.llm.sampling import SampleBound
from panelcast.tasks import apply_batch_udf

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_EMBEDDING_SIZE = 8
_FILTER_WIDTHS = (2, 3, 4)
_WINDOWS_PER_STEP = 64
_TEXTS_PER_BATCH = 64


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _windows(text: str) -> np.ndarray:
    byte_ids = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int16) + 1
    return split_into_windows(byte_ids[:, None], _WINDOW_BYTES, max(_FILTER_WIDTHS) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over the ``languages`` seen during training."""

    languages: Sequence[str]
    network: ConvNet

    @classmethod
    def fit(
        cls, docs: DataFrame, sample: SampleBound = SampleBound(4_000, 16), **settings
    ) -> Self:
        """Fit on a bounded ``sample`` of the rows that have a ``lang`` label; see ``train``."""
        rows = sample.draw(docs, docs.select("doc_id", col("lang").alias("label")))
        return cls.train(
            rows["text"].to_pylist(), rows["label"].to_pylist(), **settings
        )

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        filters_per_width: int = 16,
        steps: int = 500,
        seed: int = 0,
    ) -> Self:
        """Train on windows sampled uniformly across languages, ignoring texts without letters.

        Windows are randomly truncated so that the network also learns to classify very short texts.
        """
        windows_by_language = {}
        for text, label in zip(texts, labels):
            if _has_letter(text):
                windows_by_language.setdefault(label, []).append(_windows(text))
        languages = sorted(windows_by_language)

        rng = np.random.default_rng(seed)
        embeddings = rng.standard_normal((257, _EMBEDDING_SIZE))
        network = ConvNet.start(
            embeddings, _FILTER_WIDTHS, filters_per_width, len(languages), rng
        )

        def sample_window(language_index: int) -> np.ndarray:
            documents = windows_by_language[languages[language_index]]
            windows = documents[rng.integers(len(documents))]
            window = windows[[rng.integers(len(windows))]]
            window[:, rng.integers(8, 2 * _WINDOW_BYTES) :] = 0
            return window

        def generate_batches(
            num_batches: int,
        ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
            for classes in rng.integers(
                len(languages), size=(num_batches, _WINDOWS_PER_STEP)
            ):
                yield list(map(sample_window, classes)), classes

        if len(languages) > 1:
            network.train(
                generate_batches(steps - steps // 5), rate=0.02, embedding_rate=1.0
            )
            network.train(generate_batches(steps // 5), rate=0.003, embedding_rate=0.2)
        return cls(languages, network)

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text.

        The windows of all texts are scored in one batch. Their probabilities are then averaged
        per text, weighted by each window's byte count.
        """
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        windows_per_text = list(map(_windows, texts))
        windows = np.concatenate(windows_per_text)
        offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
        probs = softmax(self.network.logits(self.network.peaks(windows)))
        byte_counts = np.count_nonzero(windows[:, :_WINDOW_BYTES], axis=1)
        return [
            (
                (
                    self.languages[scores.argmax()],
                    round(float(scores.max() / scores.sum()), 4),
                )
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, scores in zip(
                texts, np.add.reduceat(probs * byte_counts, offsets)
            )
        ]

    def predict(self, column: Column | str = "text") -> Column:
        """Return a struct column with each full text's ``language`` and a ``score`` from 0 to 1.

        Null texts and texts without letters get 'und' with score 0, as do all texts if the model
        had no training data. Ties between languages are broken alphabetically.
        """

        def predict_language(texts: pa.Array) -> list[tuple[str, float]]:
            batches = batched((text.as_py() for text in texts), _TEXTS_PER_BATCH)
            return [
                prediction for batch in batches for prediction in self.identify(batch)
            ]

        return apply_batch_udf(
            predict_language, "language string, score double", text_of(column)
        )
