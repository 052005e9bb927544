"""Mix sources to target weights by up- and downsampling documents with DataFrame operations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.literals import constant, lookup_number
from panelcast.llm.documents import text_of
from panelcast.llm.staging import ScratchDirectory, stage
from panelcast.operators.joins import lookup_join
from panelcast.operators.ordering import with_row_index

_ADDED_COLUMNS = ("size", "source_size", "target", "copies", "copy")

# Number of hash bits that a double can represent exactly.
_RANDOM_BITS = 53


def word_count(column: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_of(column), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


@dataclass(frozen=True)
class Mixture:
    """Defines how much each ``source`` contributes to the mixed corpus.

    ``weights`` maps sources to weights; unlisted sources are excluded. It can also be a list,
    assigned round-robin to the sources in code point order with the null source last. The total
    target is ``budget`` times the corpus size. Each source is capped at ``max_repeats`` times its
    own size, and any shortfall is redistributed to the other sources by weight.

    One long document can push a small source far from its target, so each source uses whichever of
    the ``seeds`` brings it closest. A single seed gives plain independent sampling.
    """

    weights: Mapping[str, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_repeats: float = 3
    seeds: Sequence[int] = range(16)

    def targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute ``source_size`` and ``target`` per ``source`` from each row's ``size``.

        The per-source table stays distributed; only a few aggregates are collected to the driver.
        """
        totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = with_row_index(
            totals, [asc_nulls_last("source")], "place"
        ).withColumns(
            {
                "weight": self._weight(),
                "cap": col("source_size") * float(self.max_repeats),
            }
        )
        target = least(col("weight") * self._level(sources), "cap")
        return sources.select("source", "source_size", target.alias("target"))

    def emit(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return one row per sampled copy of each document.

        Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy``. A source's sampling
        rate is its target divided by its size. A document's ``copies`` is the integer part of that
        rate, plus one with probability equal to the fractional part. ``copy`` is the 1-based copy
        index; a document with no copies gets a single row with ``copy`` 0.

        Sampling hashes the seed, id and size, so it is deterministic and treats duplicate rows
        identically. ``size`` defaults to the word count. A source of size 0 contributes nothing.
        """
        return self._emit(docs, size, struct("*").dropFields(*_ADDED_COLUMNS)).select(
            "row.*", *_ADDED_COLUMNS
        )

    def mix(self, docs: DataFrame, size: Column | None = None) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, once per copy from ``emit``."""
        return self._emit(docs, size, struct("*")).filter("copy > 0").select("row.*")

    def _emit(
        self, docs: DataFrame, size: Column | None, row_struct: Column
    ) -> DataFrame:
        size = word_count() if size is None else coalesce(size, lit(0)).cast("bigint")
        with_size = docs.select(
            row_struct.alias("row"), "doc_id", "source", size.alias("size")
        )
        with_stats = _join_source_stats(with_size, self._plan(with_size.drop("row")))
        with_copies = with_stats.withColumn("copies", _sample_copy_count(col("seed")))
        first_copy = least("copies", lit(1))
        return with_copies.withColumn("copy", explode(sequence(first_copy, "copies")))

    def _plan(self, doc_sizes: DataFrame) -> DataFrame:
        """Return the ``targets`` with the ``seed`` that minimizes each source's sampling error."""
        with ScratchDirectory(doc_sizes.sparkSession) as scratch:
            doc_sizes = scratch.stage(doc_sizes)
            with_stats = _join_source_stats(
                doc_sizes, scratch.stage(self.targets(doc_sizes))
            )
            seed_errors = [
                struct(
                    F.abs(
                        F.sum(col("size") * _sample_copy_count(seed)) - col("target")
                    ),
                    seed,
                )
                for seed in (lit(seed).alias("seed") for seed in self.seeds)
            ]
            best_seed = array_min(array(*seed_errors))["seed"].alias("seed")
            return stage(
                with_stats.groupBy("source", "source_size", "target").agg(best_seed)
            )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            return coalesce(lookup_number(col("source"), self.weights), lit(0.0))
        weight_idx = (col("place") % len(self.weights)).cast("int")
        return get(constant(list(self.weights), "array<double>"), weight_idx)

    def _level(self, sources: DataFrame) -> float:
        """Find the size per unit weight by water-filling until no more sources hit their cap."""
        level, prev_capped_count = 0.0, None
        while True:
            is_capped = col("weight") * level >= col("cap")
            total_size, capped_count, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, col("cap")).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return level
            level = max(
                level, (self.budget * total_size - capped_size) / uncapped_weight
            )
            prev_capped_count = capped_count


def _join_source_stats(docs: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Join the staged per-source stats. Wrapping the join key in a struct makes it null-safe."""
    join_key = struct("source")
    lookup_df = source_stats.withColumn("key", join_key).drop("source")
    return lookup_join(
        docs.withColumn("key", join_key), lookup_df, ["key"], "inner", measure=False
    )


def _sample_copy_count(seed: Column) -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    random_bits = shiftrightunsigned(
        xxhash64(seed, "doc_id", "size"), 64 - _RANDOM_BITS
    )
    return floor(rate) + (random_bits / 2.0**_RANDOM_BITS < rate % 1).cast("int")
