"""Corpus-wide removal of exact and near-duplicate lines."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.components import with_root
from panelcast.llm.documents import deduplicate_by_identity, identity, text_of
from panelcast.llm.minhash import MinHash
from panelcast.llm.staging import ScratchDirectory, stage


def drop_similar_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate the lines in ``text`` and add ``lines_kept`` and ``lines_removed`` counts.

    Lines are split on line feeds and trimmed for comparison. Each connected component of identical
    or similar lines keeps its first occurrence in the document with the smallest id (nulls first).
    Blank lines are always kept. Documents with null text or no remaining lines are returned with
    empty text. Rows with the same id and text are deduplicated.

    Exact duplicates are detected by a 64-bit hash, so the similarity search covers only distinct
    lines. No Python runs on the executors unless ``minhash`` is the faster ``NumpyMinHash``.
    """
    exploded_lines = posexplode(split(text_of(), "\n")).alias("number", "line")
    lines = docs.select(identity().alias("identity"), "text").select(
        "identity", exploded_lines
    )
    lines = lines.withColumn("text", _strip_whitespace(col("line")))
    position_hash = xxhash64("identity", "number")
    node = when(col("text") == "", position_hash).otherwise(xxhash64("text"))
    lines = lines.withColumn("node", node)

    with ScratchDirectory(docs.sparkSession) as scratch:
        roots = minhash.find_roots(lines.select("node", "text"), scratch)
        first_occurrences = lines.groupBy("node").agg(
            F.min(struct("identity", "number")).alias("first")
        )
        components = with_root(first_occurrences, roots, "node").groupBy("root")
        retained_lines = components.agg(F.min("first").alias("first"))
        line_numbers = sort_array(collect_list("first.number")).alias("kept")
        retained_by_doc = stage(
            retained_lines.groupBy("first.identity").agg(line_numbers)
        )

    joined = deduplicate_by_identity(docs).join(retained_by_doc, "identity", "left")
    split_docs = joined.withColumns(
        {"lines": split(text_of("row.text"), "\n"), "kept": coalesce("kept", array())}
    )
    text = array_join(transform("kept", lambda index: get("lines", index)), "\n")
    row = (
        col("row")
        .withField("text", text)
        .withField("lines_kept", size("kept"))
        .withField("lines_removed", size("lines") - size("kept"))
    )
    return split_docs.select(row.alias("row")).select("row.*")


def _strip_whitespace(line: Column) -> Column:
    """Trim whitespace, checking both ends first because Spark's trim scans the whole string."""
    whitespace_checks = [
        check(char) for check in (line.startswith, line.endswith) for char in whitespace
    ]
    return when(greatest(*whitespace_checks), btrim(line, lit(whitespace))).otherwise(
        line
    )
