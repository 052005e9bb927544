"""Tests for SimHash grouping, pigeonhole Hamming search and union-find against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from panelcast.functions.literals import create_local_df
from panelcast.llm import hamming, simhash
from panelcast.llm.components import find_roots
from panelcast.llm.staging import ScratchDirectory
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    generate_text,
    collect_sorted_rows,
    replace_random_words,
)
from tests.support import rows_of


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.text(alphabet="aAbÉé \t\n\x0b\x0c\r\x1c\x85 😀", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text) % 2**64 == reference_simhash(text)


def test_union_find_handles_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(100, 1_000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50)],
        (7, 99),
        (-1, -1),
    ]
    roots = find_roots(
        create_local_df(spark, edges, "one long, other long"), ScratchDirectory(spark)
    )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys([*range(50), 99], 0)
    assert dict(rows_of(roots)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize(("parts", "distance"), [(1, 2), (2, 2), (3, 2), (4, 3)])
def test_thresholds_minimize_cost_without_losing_recall(parts, distance):
    costs = (
        np.random.default_rng(2)
        .exponential(size=(parts, distance + 2, 40))
        .cumsum(axis=1)
    )
    thresholds = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == distance - parts + 1).all()

    allocations = [
        u for u in product(range(distance + 2), repeat=parts) if sum(u) == distance + 1
    ]
    min_cost = np.min(
        [costs[range(parts), units].sum(axis=0) for units in allocations], axis=0
    )
    actual_cost = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    np.testing.assert_allclose(actual_cost, min_cost)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(3).integers(2, size=(2_000, 64)).astype(float)
    bits[:, ::5] = bits[:, :1]
    partitions = hamming.group_correlated_bits(bits.T @ bits, len(bits), parts=3)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )
    assert set(range(0, 64, 5)) <= set(partitions[0])


def test_large_corpus_uses_fewer_bit_partitions():
    assert [
        hamming.choose_partition_count(n_rows, 2) for n_rows in (0, 10**6, 3 * 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize(
    ("distance", "crowded_above"), [(0, 9), (2, 10_000), (2, 9), (3, 150)]
)
def test_hamming_graph_components_match_brute_force(spark, distance, crowded_above):
    rng = random.Random(4)
    # A third of the values share 40 bits, which forces unequal thresholds across partitions.
    centres = [rng.getrandbits(rng.choice([24, 64, 64])) for _ in range(150)]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4))))
        - 2**63
        for centre in centres * 4 + centres[:1] * 250
    }
    scratch = ScratchDirectory(spark)
    staged_df = scratch.stage(
        create_local_df(spark, zip(fingerprints), "fingerprint long")
    )
    edges = hamming.find_hamming_edges(
        staged_df, distance, scratch, crowded_above
    ).filter("one != other")
    edges = set(rows_of(edges))

    assert all(_hamming_distance(*edge) <= distance for edge in edges)
    actual = brute_force_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == brute_force_components(
        fingerprints, lambda a, b: _hamming_distance(a, b) <= distance
    )


def test_groups_match_brute_force(spark, no_broadcast):
    originals = [generate_text(seed, words=900) for seed in range(6)]
    rows = [
        (100 + n, replace_random_words(originals[n % 6], n % 7, n)) for n in range(90)
    ]
    rows += [row[:2] for row in EDGE_CASE_ROWS]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = brute_force_components(
        fingerprints, lambda a, b: _hamming_distance(a, b) <= 2
    )
    assert any(
        _hamming_distance(a, b) > 2
        for group in groups.values()
        for a in group
        for b in group
    )

    def get_component_id(fingerprint):
        ids = {
            doc_id
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in groups[fingerprint]
        }
        return min(ids - {None}, default=None)

    result = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (doc_id, fp, get_component_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keeps_one_unmodified_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(odd_docs))
    assert [row[0] for row in rows_of(deduped_df, "doc_id")] == [
        -8,
        1,
        4,
        5,
        5,
        7,
        2**63 - 1,
        None,
        None,
    ]


def test_empty_table_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).count() == 0
