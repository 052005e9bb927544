"""Small synthetic corpora for the tests."""

import random
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.functions.literals import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "identity",
        "row",
        "others",
        "place",
        "key",
        "salt",
        "frequent",
        "count",
        "label",
        "node",
    ),
    *(
        "root",
        "fingerprint",
        "digest",
        "content",
        "size",
        "target",
        "copy",
        "score",
        "statistics",
    ),
    *(
        "lines",
        "kept",
        "number",
        "ids",
        "rank",
        "margin",
        "found",
        "_salt",
        "_tasks",
        "a.b c",
    ),
)


def generate_text(
    seed: int, words: int = 60, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    tokens = ("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words))
    return " ".join(tokens).capitalize() + "."


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n", "en", "b"),
    (4, "12 34 !!", "en", "a"),
    (None, generate_text(1), "en", "a"),
    (None, generate_text(2), None, None),
    (None, None, None, None),
    *[(5, generate_text(3), "en", "b")] * 3,
    (5, generate_text(4), "fr", "b"),
    (6, generate_text(3).upper(), "en", "é"),
    (7, "Ünï cödé 😀 \x00 é <|endoftext|> İΣ", "fr", "Z"),
    (-8, generate_text(5, words=60_000), "en", "a"),
    (2**63 - 1, "one", "fr", ""),
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded, SCHEMA).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def brute_force_components(nodes: Sequence[Hashable], has_edge: Callable) -> dict:
    """Map each node to its connected component by checking every pair."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
