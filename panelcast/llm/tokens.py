"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

_WORD_CACHE_SIZE = 650_000
_SPLIT_BYTES_PER_BATCH = 4 * 2**20
_WORDS_PER_BATCH = 500
_PROBE_TEXT = " It's 42,\tisn't it?\n\nCafé  AU lait, e.g., 3.5... "


class Encoder:
    """Encodes text with the tokenizer in the JSON ``definition``, without special tokens.

    If the tokenizer is case-insensitive and never merges across words, a text's ids are the
    concatenation of its words' ids. Each distinct word is then tokenized once, which is several
    times faster. A fixed-size cache holds the first words seen, which include the frequent ones.
    """

    def __init__(self, definition: str):
        # A task has one core; the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self._splits_words = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, without truncation. Texts must not be null."""
        encode = self._word_by_word if self._splits_words else self._whole
        for batch in _batch_by_bytes(texts.cast(pa.string()), _SPLIT_BYTES_PER_BATCH):
            yield from encode(batch)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return [pack_ids(encoding.ids) for encoding in encodings]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = _split_into_words(texts)
        encoded = words.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

        cached = list(map(self._known.get, distinct))
        missing = [word for word, ids in zip(distinct, cached) if ids is None]
        new_ids = dict(
            chain.from_iterable(map(self._tokenize, batched(missing, _WORDS_PER_BATCH)))
        )
        self._known.update(islice(new_ids.items(), _WORD_CACHE_SIZE - len(self._known)))

        ids = pa.array(list(map(new_ids.get, distinct, cached)), pa.binary()).take(
            encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _tokenize(self, words: Sequence[str]) -> Iterator[tuple[str, bytes]]:
        """Return (word, packed ids) pairs. One batched call is far cheaper than one per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * ID_BYTES
        )
        ids = pack_ids(encoding.ids)
        return zip(words, (ids[start:end] for start, end in pairwise(offsets.tolist())))


@lru_cache(maxsize=1)
def worker_encoder(definition: Broadcast) -> Encoder:
    """Return this Python worker's encoder, cached across tasks until the broadcast changes."""
    return Encoder(definition.value)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_into_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, then split before a space, a newline, or a period or comma following a-z."""
    lowered = pc.ascii_lower(texts)
    _, offsets_buffer, data_buffer = lowered.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])

    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), words)


def _batch_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Group consecutive texts into batches of about ``batch_bytes``, never splitting a text."""
    batch_ids = pc.binary_length(texts).to_numpy().cumsum() // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))
