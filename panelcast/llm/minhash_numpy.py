"""MinHash clustering with the per-shingle work done in Python, which is much faster than SQL."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer
from xxhash import xxh3_64_intdigest

from panelcast.llm.documents import map_text
from panelcast.llm.minhash import PARITY_BITS, MinHash
from panelcast.tasks import apply_batch_udf

# Number of texts hashed at a time, small enough to keep the arrays in the CPU cache.
_TEXTS_PER_BATCH = 64

# 2**64 divided by the golden ratio, a common odd multiplier for mixing bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


class NumpyMinHash(MinHash):
    """NumPy ``MinHash`` with the same settings. Bucketing, pairing and union-find stay in SQL."""

    def band_keys(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``node`` and band, with the LSH ``bucket`` for that band."""

        def compute_buckets(batch: pa.Array) -> list[np.ndarray]:
            chunks = batched((text.as_py() for text in batch), _TEXTS_PER_BATCH)
            return [keys for chunk in chunks for keys in self._buckets(chunk)]

        keys = apply_batch_udf(compute_buckets, "array<bigint>", "text")
        return texts.select("node", explode_outer(keys).alias("bucket"))

    def _buckets(self, texts: Sequence[str]) -> np.ndarray:
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        n_starts = len(chars) - self.shingle_chars + 1
        is_valid = text_ids[:n_starts] == text_ids[-n_starts:]
        hashes = _combine_hashes(
            [chars[i : i + n_starts] for i in range(self.shingle_chars)]
        )[is_valid]

        num_bins = self.bands * self.rows
        bin_ids = ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
        minima = np.full((len(texts), num_bins), _EMPTY, np.uint64)
        np.minimum.at(
            minima.ravel(), text_ids[:n_starts][is_valid] * num_bins + bin_ids, hashes
        )
        for power in range(num_bins.bit_length()):
            minima = np.where(
                minima == _EMPTY, np.roll(minima, -(2**power), axis=1), minima
            )

        rows = [minima[:, row_bins] for row_bins in self._bins_of_rows]
        return _combine_hashes([*rows, np.arange(self.bands, dtype=np.uint64)]).view(
            np.int64
        )

    def _sketched(self, texts: DataFrame) -> DataFrame:
        def compute_sketch(text: str) -> tuple[int, np.ndarray]:
            hashes = np.fromiter(
                map(xxh3_64_intdigest, self._shingle_set(text)), np.uint64
            )
            bit_counts = np.bincount(
                (hashes % PARITY_BITS).view(np.int64), minlength=PARITY_BITS
            )
            return len(hashes), np.packbits(bit_counts & 1).view(np.int64)

        sketches = map_text(
            compute_sketch, "shingles bigint, parity array<bigint>", "text"
        )
        return texts.withColumn("sketch", sketches).select("node", "text", "sketch.*")

    def _common_shingles(self, left_col: str, right_col: str) -> Column:
        def count_common(*arrays: pa.Array) -> list[int]:
            left, right = (
                (self._shingle_set(text.as_py()) for text in array) for array in arrays
            )
            return [len(a & b) for a, b in zip(left, right)]

        return apply_batch_udf(count_common, "int", left_col, right_col)

    def _shingle_set(self, text: str) -> set[str]:
        width = self.shingle_chars
        return {text[i : i + width] for i in range(len(text) - width + 1)}


def _combine_hashes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine uint64 arrays element-wise into one array of hashes."""
    hashes = arrays[0].copy()
    for array in arrays[1:]:
        hashes *= _MULTIPLIER
        hashes += array
    for _ in range(2):
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
