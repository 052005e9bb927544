"""Tests for similarity digests against naive implementations and texts with known overlap."""

import math
import random
from base64 import b64decode
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import digests
from panelcast.llm.digests import Digester, compare
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows_of


@pytest.fixture(scope="module")
def digester(spark):
    return Digester.fit(
        documents(spark, [(n, generate_text(n, 400)) for n in range(30)])
    )


@pytest.mark.parametrize("size", [0, 31, 32, 33, 500, 16_384 + 32, 20_000])
def test_rolling_entropy_matches_per_window_entropy(size):
    data = (b"a" * 40 + bytes(random.Random(size).choices(range(220, 256), k=size)))[
        :size
    ]
    windows = (Counter(data[i : i + 32]) for i in range(size - 31))
    entropy = [
        -sum(n / 32 * math.log2(n / 32) for n in window.values()) for window in windows
    ]
    np.testing.assert_allclose(
        digests.entropy_classes(data), np.multiply(entropy, 200), atol=1.02
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_popular_windows_are_frequent_rolling_minima(ranks):
    spans = [range(i, min(i + 32, len(ranks))) for i in range(max(1, len(ranks) - 31))]
    minima = Counter(min(span, key=ranks.__getitem__) for span in spans)
    expected = [
        index
        for index, count in minima.items()
        if count >= min(8, max(minima.values()))
    ]
    assert digests.select_popular_windows(np.array(ranks)).tolist() == expected


def test_entropy_classes_are_ranked_by_corpus_frequency(spark):
    ranks = Digester.fit(
        documents(spark, [(1, "a" * 900), (2, "ab" * 90), (3, None)])
    ).ranks
    assert (ranks[0], ranks[200]) == (1_000, 999)


@pytest.mark.parametrize("words", [300, 6_000])
@pytest.mark.parametrize("share", [0.0, 0.25, 0.5, 0.9])
def test_similarity_approximates_text_overlap(digester, words, share):
    text = generate_text(100, words)
    unrelated_text = generate_text(101, words)
    overlap = int(share * len(text))
    left = digester.digest(text)
    right = digester.digest(text[:overlap] + unrelated_text[overlap:])
    assert (
        compare(left, right) == compare(right, left) == pytest.approx(share, abs=0.12)
    )


def test_matches_passage_deep_in_bloom_filter_chain(digester):
    long_text = generate_text(102, 20_000)
    long_digest = digester.digest(long_text)
    assert len(b64decode(long_digest)) > 20 * 256
    assert compare(digester.digest(long_text[-9_000:-8_000]), long_digest) > 0.5
    assert compare(digester.digest(generate_text(103, 170)), long_digest) < 0.2


def test_short_and_empty_texts_match_only_identical_texts(digester):
    texts = ["", "a", "b", "a" * 32, "b" * 5_000]
    scores = [
        [compare(digester.digest(a), digester.digest(b)) for a in texts] for b in texts
    ]
    np.testing.assert_array_equal(scores, np.eye(len(texts)))


def test_spark_digests_match_local_digests_for_edge_case_rows(odd_docs):
    hasher = Digester.fit(odd_docs)
    df = odd_docs.select(hasher.digests("text", "source").alias("both"))
    result = df.select(
        df.both[0], digests.digest_similarity(df.both[0], df.both[1])
    ).toDF("a", "b")
    pairs = [[hasher.digest(row[i] or "") for i in (1, 3)] for row in EDGE_CASE_ROWS]
    assert rows_of(result) == sorted((pair[0], compare(*pair)) for pair in pairs)


def test_fit_on_empty_table_returns_usable_hasher(no_docs):
    hasher = Digester.fit(no_docs)
    assert (
        hasher.digest(generate_text(0))
        and not no_docs.select(hasher.digests("text")).collect()
    )
