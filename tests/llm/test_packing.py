"""Tests for sequence packing: optimal bin fills and a lossless round trip of token IDs."""

import os
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import jobs
from panelcast.llm.bin_slack import find_best_subset, pack_bins
from panelcast.llm.packing import Packer, Piece
from panelcast.llm.tokens import Encoder, pack_ids
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import rows_of, to_pandas

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


@pytest.fixture(scope="module")
def packer():
    return jobs.default_packer()


@pytest.fixture(scope="module")
def ids_of(packer):
    tokenizer = Tokenizer.from_file(packer.vocabulary_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@given(COUNTS, st.integers(0, 60))
def test_best_subset_sum_matches_brute_force(counts, capacity):
    subset = find_best_subset(capacity, sorted(counts, reverse=True), counts)
    assert subset <= Counter(counts)
    sums = map(
        sum, product(*[range(0, n * count + 1, n) for n, count in counts.items()])
    )
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


@given(COUNTS)
def test_bin_packing_uses_each_item_once(counts):
    bins = list(pack_bins(counts, 30))
    assert Counter(length for lengths in bins for length in lengths) == counts
    assert all(sum(lengths) <= 30 for lengths in bins)


def test_bin_packing_is_tighter_than_greedy():
    assert list(pack_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 70), max_size=25), st.sampled_from([0, 3, 30]))
def test_at_most_one_sequence_exceeds_max_slack(lengths, max_slack):
    inputs = [
        Piece(n, 0, size, memoryview(pack_ids(range(size))))
        for n, size in enumerate(lengths)
    ]
    sequences = list(Packer("", 1, capacity=30, max_slack=max_slack).arrange(inputs))
    sequence_lengths = sorted(
        sum(piece.length for piece in sequence) for sequence in sequences
    )
    assert all(0 < total <= 30 for total in sequence_lengths)
    assert all(total >= 30 - max_slack for total in sequence_lengths[1:])

    pieces = sorted(
        (piece for sequence in sequences for piece in sequence), key=lambda p: p[:2]
    )
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        piece.ids for piece in inputs
    )
    assert all(piece.ids[:4] == pack_ids([piece.start]) for piece in pieces)
    if max_slack == 30:
        assert len(pieces) == sum(-(-size // 30) for size in lengths)


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"aZ9.'sΣİé́ \n\x0b\x1c 😀\0", "<|endoftext|>"])))
def test_cached_encoding_matches_tokenizer(both_encoders, fragments):
    (encoder, tokenizer), text = both_encoders, "".join(fragments)
    ids = pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
    assert list(encoder.encode(pa.array(["skipped", text, "", text])[1:])) == [
        ids,
        b"",
        ids,
    ]


def test_job_packs_every_token_with_little_padding(spark, small_dir, ids_of):
    pieces = to_pandas(jobs.packed_pieces(spark, small_dir), ["doc_id", "start"])
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    tokens_by_doc = dict(zip(docs.doc_id, map(ids_of, docs.text)))
    for piece in pieces.itertuples():
        ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids[piece.start :][: piece.length])
        )

    by_doc = pieces.groupby("doc_id").length
    assert by_doc.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    assert (by_doc.cumsum() - pieces.length == pieces.start).all()
    by_sequence = pieces.sort_values("offset").groupby("sequence_id").length
    assert (by_sequence.cumsum().sort_index() - pieces.length == pieces.offset).all()
    assert by_sequence.sum().max() == 2048 and by_sequence.sum().mean() > 0.99 * 2048


def test_edge_case_packing_is_lossless_and_independent_of_partitioning(
    packer, odd_docs, ids_of
):
    small_packer = replace(packer, capacity=64, pool_tokens=500)
    pieces = small_packer.pieces(odd_docs, shards=3)
    actual = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in pieces.collect()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    expected = [
        (row[0], *indexed_token)
        for row in EDGE_CASE_ROWS
        for indexed_token in enumerate(ids_of(row[1]))
    ]
    assert actual == Counter(expected)
    assert collect_sorted_rows(
        small_packer.pieces(odd_docs.repartition(5), shards=3)
    ) == collect_sorted_rows(pieces)


def test_skewed_doc_id_is_distributed_across_shards(spark, packer):
    docs = spark.range(3_000, numPartitions=12).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in packer.pieces(docs, shards=6).collect()
    )
    assert shard_sizes.total() >= 3_000 and max(shard_sizes.values()) <= 1_500


def test_sequences_are_padded_unless_length_is_power_of_two(spark, packer):
    rows = [(1, "a " * 7), (2, "b " * 9), (3, generate_text(0))]
    small_packer = replace(packer, capacity=12, max_slack=12)
    for docs in (documents(spark, rows[:2]), documents(spark, rows)):
        pieces = small_packer.pieces(docs)
        expected = defaultdict(bytes)
        for sequence_id, _, ids in rows_of(pieces, "sequence_id", "offset", "ids"):
            expected[sequence_id] += ids
        for row in small_packer.sequences(pieces, pad_id=9).collect():
            padding = 0 if row.length in (1, 2, 4, 8) else 12 - row.length
            assert row.ids == expected.pop(row.sequence_id) + pack_ids([9] * padding)
        assert not expected


def test_empty_table_returns_no_sequences(packer, no_docs):
    assert packer.sequences(packer.pieces(no_docs)).count() == 0
