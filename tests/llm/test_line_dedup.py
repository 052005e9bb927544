"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.functions.literals import create_local_df
from panelcast.llm.jobs import deduplicated_lines
from panelcast.llm.line_dedup import drop_similar_lines
from panelcast.llm.minhash import MinHash
from panelcast.llm.minhash_numpy import NumpyMinHash
from tests.llm.corpora import (
    brute_force_components,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import rows_of


@cache
def _shingles(line):
    return {line[i : i + 9] for i in range(max(1, len(line) - 8))}


def _jaccard(left, right):
    return len(_shingles(left) & _shingles(right)) / len(
        _shingles(left) | _shingles(right)
    )


def _brute_force_dedup(rows):
    lines = {line.strip() for _, text in rows for line in text.split("\n")}
    components = brute_force_components(lines, lambda a, b: _jaccard(a, b) >= 0.8)
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            if line.strip() not in seen:
                kept_lines.append(line)
                seen |= components[line.strip()] - {""}
        yield doc_id, "\n".join(kept_lines), len(kept_lines), text.count(
            "\n"
        ) + 1 - len(kept_lines)


@pytest.fixture(params=[MinHash, NumpyMinHash])
def kind(request):
    return request.param


@pytest.mark.parametrize("crowded_above", [1_000, 5])
def test_keeps_first_line_of_each_component(
    spark, no_broadcast, plans_behind, kind, crowded_above
):
    # Cover variants above and below the threshold, and a transitive chain with dissimilar ends.
    lines = [
        replace_random_words(generate_text(n % 4, 45, "abcdéö😀"), n % 5, n)
        for n in range(200)
    ]
    chain = [generate_text(9, 50)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1, step))
    lines += chain + [generate_text(seed, 12) for seed in range(20, 80)]
    lines += [
        "",
        " ",
        "ok",
        " ok\r",
        "OK",
        "=" * 20,
        "=" * 500,
        "la " * 9,
        "la " * 90,
    ] * 2
    random.Random(0).shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]

    result = drop_similar_lines(
        documents(spark, rows), kind(crowded_above=crowded_above)
    )
    actual = rows_of(result, "doc_id", "text", "lines_kept", "lines_removed")
    assert actual == list(_brute_force_dedup(rows))
    plans = plans_behind(result)
    assert not re.search("Cartesian|NestedLoop", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (kind is NumpyMinHash)


@pytest.mark.parametrize(
    ("length", "at_least"), [(17, 480), (44, 495), (98, 499), (440, 499)]
)
def test_lsh_finds_pairs_at_threshold_without_false_positives(
    spark, kind, length, at_least
):
    shift = (length - 8) // 9
    texts = [generate_text(seed, 120) for seed in range(500)]
    pairs = [(text[:length], text[shift : shift + length]) for text in texts]
    assert {_jaccard(*pair) for pair in pairs} == {0.8}

    lines = enumerate(line for pair in pairs for line in pair)
    keys = kind().band_keys(create_local_df(spark, lines, "node long, text string"))
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    candidate_pairs = set(rows_of(buckets.where("a < b"), "a", "b"))
    assert candidate_pairs <= {(2 * n, 2 * n + 1) for n in range(500)}
    assert len(candidate_pairs) >= at_least


def test_preserves_other_columns_for_edge_case_rows(odd_docs, kind):
    result = drop_similar_lines(
        odd_docs.withColumn("lines_kept", lit("replaced")), kind()
    )
    assert result.columns == [*odd_docs.columns, "lines_kept", "lines_removed"]
    rows = result.collect()
    assert {row["node"] for row in rows} == {"own node"}
    expected = {(row.doc_id, row.text or "") for row in odd_docs.collect()}
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )


def test_returns_empty_text_when_all_lines_are_duplicates(spark):
    docs = documents(spark, [(1, "a\nb"), (None, "b\na\na")])
    actual = rows_of(drop_similar_lines(docs), "doc_id", "text", "lines_removed")
    assert actual == [(1, "", 2), (None, "b\na", 1)]


def test_empty_table_returns_no_rows(no_docs, kind):
    assert drop_similar_lines(no_docs, kind()).count() == 0


def test_job_runs_without_python_udfs(spark, tmp_path, plans_behind):
    line = generate_text(1, 60)
    rows = [
        (1, line),
        (2, f"{replace_random_words(line, 1, 0)}\n{generate_text(2, 12)}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = deduplicated_lines(spark, str(tmp_path))
    actual = rows_of(result, "doc_id", "text", "lines_kept", "lines_removed")
    assert actual == list(_brute_force_dedup(rows))
    assert not re.search("Python|Arrow|Pandas", plans_behind(result))
