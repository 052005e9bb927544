"""Cluster short texts by the Jaccard similarity of their character shingles, without Python UDFs.

Signatures use one-permutation MinHash with rotation densification (Shrivastava and Li, 2014),
which hashes each shingle once regardless of signature length. Texts that share an LSH bucket are
candidates. The connected components are identical to those from verifying every candidate pair,
but pairs already known to be in the same component are skipped.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    isnotnull,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from panelcast.functions.literals import constant
from panelcast.hints import with_expensive_columns
from panelcast.llm.components import find_roots, with_root
from panelcast.llm.documents import find_hot_keys
from panelcast.llm.staging import ScratchDirectory
from panelcast.session import get_shuffle_partitions

# Fraction of texts sampled to detect skewed buckets that need salting. Does not affect results.
_SKEW_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 4

_HASHES = 2**62
_MEMBERS_PER_BLOCK = 256

PARITY_BITS = 2_048
_PARITY_WORDS = PARITY_BITS // 64


@dataclass(frozen=True)
class MinHash:
    """Links texts whose character shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_chars`` long. With the default banding, a pair with similarity 0.8 is a
    candidate with probability 0.9998, or about 0.98 for the shortest texts. Buckets with more than
    ``crowded_above`` texts outside their largest component go through extra rounds of pivot
    matching before pairwise comparison.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 16
    rows: int = 4
    crowded_above: int = 1_000

    def __post_init__(self):
        if not (0 < self.bands * self.rows <= 64 and self.rows in (1, 2, 4, 8)):
            raise ValueError(
                "A signature has at most 64 bins, in bands of 1, 2, 4 or 8."
            )

    def find_roots(self, texts: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return the component ``root`` of each linked ``node``. Input rows may be duplicated."""
        # A text shorter than one shingle can only match itself.
        deduped = texts.filter(length("text") >= self.shingle_chars).dropDuplicates(
            ["node"]
        )
        with ScratchDirectory(texts.sparkSession) as band_scratch:
            members = scratch.stage(
                self._sharing(band_scratch.stage(self.band_keys(deduped)))
            )
        candidates = scratch.stage(deduped.join(members, "node", "left_semi"))
        sketches = scratch.stage(self._sketched(candidates))

        edges = self._verify(_pair_with_pivots(members, scratch), sketches)
        prev_hot_count = None
        while True:
            roots = find_roots(edges, scratch)
            edges = roots.toDF("one", "other")
            unresolved = _find_multi_component_members(
                with_root(members, roots, "node"), scratch
            )
            hot_df = unresolved.filter(
                col("outside") & (col("outsiders") > self.crowded_above)
            )
            hot_count = hot_df.count()
            if not hot_count or (prev_hot_count and hot_count > 0.9 * prev_hot_count):
                break
            edges = edges.unionByName(
                self._verify(_pair_with_pivots(hot_df, scratch), sketches)
            )
            prev_hot_count = hot_count

        remaining_pairs = self._remaining_pairs(unresolved, sketches, scratch)
        return find_roots(
            edges.unionByName(self._verify(remaining_pairs, sketches)), scratch
        )

    def band_keys(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``node`` and band, with the LSH ``bucket`` for that band.

        An empty bin takes its value from the next non-empty bin. Bins are assigned to bands in
        shuffled order so that even a short text has distinct bands. No Spark shuffle is needed if
        ``texts`` is already partitioned by node.
        """
        df = self._signatures(texts).withColumn(
            "band", explode(lit(list(range(self.bands))))
        )

        values = []
        for row in range(self.rows):
            masks = constant(
                [-(2**i) for i in self._bins_of_rows[row]], "array<bigint>"
            )
            next_bins = col("filled").bitwiseAND(get(masks, "band"))
            df = df.withColumn(
                "donors", when(next_bins != 0, next_bins).otherwise(col("filled"))
            )
            df = df.withColumn(bin_col := f"bin{row}", _lowest_set_bit(col("donors")))
            args = f"packed[{bin_col} div {self.rows}], {bin_col} % {self.rows} * {self._width}"
            values.append(
                expr(f"shiftleft(shiftright({args}) & {self._field}, 6) | {bin_col}")
            )
        return df.select("node", xxhash64("band", *values).alias("bucket"))

    @cached_property
    def _bins_of_rows(self) -> list[list[int]]:
        num_bins = self.bands * self.rows
        permutation = Random(0).sample(range(num_bins), num_bins)
        return [permutation[row :: self.rows] for row in range(self.rows)]

    def _signatures(self, texts: DataFrame) -> DataFrame:
        """Compute signatures by hashing each shingle into one bin and keeping each bin's minimum."""
        # Fixed-width UTF-32 allows slicing out a shingle without scanning the text. Per-shingle
        # expressions avoid + and * because their overflow checks are expensive.
        last_start = 4 * (length("text") - self.shingle_chars) + 1
        utf32 = texts.select(
            "node", encode("text", "UTF-32").alias("wide"), last_start.alias("n")
        )
        starts = utf32.withColumn("start", explode(sequence(lit(1), "n", lit(4))))
        shingle = substring("wide", col("start"), 4 * self.shingle_chars)
        hashed = starts.select(
            "node", shiftrightunsigned(xxhash64(shingle), 2).alias("hash")
        )

        # The low bits select the band and the high bits select the row. XORing the high bits moves
        # each row's hash range to the lowest values in turn, so min() needs no condition.
        rows = range(self.rows)
        bands = range(self.bands)
        span = _HASHES // self.rows
        row_mins = [F.min(col("hash").bitwiseXOR(row * span)) for row in rows]
        band = col("hash").bitwiseAND(0xFFFFFF).cast("int") % self.bands
        min_hashes = hashed.groupBy("node", band.alias("band")).agg(
            *[
                when(row_mins[row] < span, row_mins[row]).alias(f"row{row}")
                for row in rows
            ]
        )

        # Pack several minimums into each bigint and track non-empty bins in a bitmask. One column
        # per bin would make Spark generate much slower code.
        masks = [
            shiftleft(lit(self._field).cast("bigint"), self._width * row)
            for row in rows
        ]
        packed = [xxhash64(f"row{row}").bitwiseAND(masks[row]) for row in rows]
        filled = [shiftleft(isnotnull(f"row{row}").cast("bigint"), row) for row in rows]
        packed_df = min_hashes.withColumns(
            {
                "packed": reduce(Column.bitwiseOR, packed),
                "filled": reduce(Column.bitwiseOR, filled),
            }
        )
        band_cols = [
            when(col("band") == band, col("packed")).otherwise(0) for band in bands
        ]
        return packed_df.groupBy("node").agg(
            array(*map(bit_or, band_cols)).alias("packed"),
            expr(f"bit_or(shiftleft(filled, band * {self.rows}))").alias("filled"),
        )

    @property
    def _width(self) -> int:
        return min(64 // self.rows, 32)

    @property
    def _field(self) -> int:
        return 2**self._width - 1

    def _sharing(self, keys: DataFrame) -> DataFrame:
        """Keep buckets with multiple texts and add ``centrality``, a text's total bucket size."""
        sample = keys.filter(
            pmod("node", round(1 / _SKEW_SAMPLE_FRACTION)) == 0
        ).select("bucket")
        hot_keys = find_hot_keys(sample, sample.count(), _MIN_SAMPLE_COUNT)
        n_salts = when(
            col("frequent"), get_shuffle_partitions(keys.sparkSession)
        ).otherwise(1)

        salted = keys.join(hot_keys, "bucket", "left").withColumn(
            "salt", pmod("node", n_salts)
        )
        bucket_size = count("*").over(Window.partitionBy("bucket", "salt")) * n_salts
        members = salted.withColumn("size", bucket_size).filter("size > 1")
        centrality = F.sum("size").over(Window.partitionBy("node"))
        return members.select("bucket", "node", centrality.alias("centrality"))

    def _shingles(self, text_col: str) -> Column:
        return regexp_extract_all(
            text_col, lit(f"(?s)(?=(.{{{self.shingle_chars}}}))."), 1
        )

    def _common_shingles(self, left_col: str, right_col: str) -> Column:
        return size(
            array_intersect(self._shingles(left_col), self._shingles(right_col))
        )

    def _sketched(self, texts: DataFrame) -> DataFrame:
        """Add the distinct ``shingles`` count and a ``parity`` bitmap where each toggles a bit."""
        distinct_shingles = array_distinct(self._shingles("text"))
        shingles = texts.withColumn("shingle", explode_outer(distinct_shingles))
        bits = shingles.select(
            "node", pmod(F.hash("shingle"), PARITY_BITS).alias("bit")
        )
        mask = expr("shiftleft(1L, bit & 63)")
        word_idx = shiftright("bit", 6)
        parity = [
            bit_xor(when(word_idx == i, mask).otherwise(0))
            for i in range(_PARITY_WORDS)
        ]
        sketches = bits.groupBy("node").agg(
            count("*").alias("shingles"), array(*parity).alias("parity")
        )
        return texts.join(sketches, "node")

    def _plausible(self) -> Column:
        """Build a cheap prefilter with no false negatives (Sandes et al., "Bitmap filter", 2020).

        The Hamming distance between parity bitmaps is a lower bound on the number of differing
        shingles.
        """
        a, b = col("a.shingles"), col("b.shingles")
        max_distance = (a + b) * (1 - self.threshold) / (1 + self.threshold) + 1e-9
        xor_words = [
            col(f"a{i}").bitwiseXOR(col(f"b{i}")) for i in range(_PARITY_WORDS)
        ]
        hamming_distance = sum(bit_count(word).cast("double") for word in xor_words)
        return (F.abs(a - b) <= max_distance) & (hamming_distance <= max_distance)

    def _verify(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        joined, a, b = pairs, col("a"), col("b")
        for join_key, side in (("other", "b"), ("one", "a")):
            texts = sketches.select(col("node").alias(join_key), *_side(side, "text"))
            joined = joined.join(texts, join_key)
        overlap = self._common_shingles("a.text", "b.text")
        counts = joined.filter(self._plausible()).select(
            "one",
            "other",
            (a.shingles + b.shingles).alias("both"),
            overlap.alias("common"),
        )
        overlap = col("common")
        scored = with_expensive_columns(
            counts, {"jaccard": overlap / (col("both") - overlap)}
        )
        return scored.filter(col("jaccard") >= self.threshold).select("one", "other")

    def _remaining_pairs(
        self, unresolved: DataFrame, sketches: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return the cross-component pairs within each bucket that pass the prefilter.

        Each bucket is split into blocks, and only texts outside its largest component are
        replicated to every block. Each pair is emitted once, from its lowest shared bucket.
        """
        buckets = unresolved.groupBy("node").agg(
            collect_list("bucket").alias("buckets")
        )
        members = unresolved.join(
            scratch.stage(sketches.drop("text").join(buckets, "node")), "node"
        )
        n_blocks = ceil(col("members") / _MEMBERS_PER_BLOCK)
        block = pmod("node", n_blocks)
        all_blocks = explode(sequence(lit(0), n_blocks - 1))
        fields = "node", "root", "outside", "buckets"
        blocked = members.select("bucket", block.alias("block"), *_side("a", *fields))
        outside_df = members.filter("outside")
        replicated = outside_df.select(
            "bucket", all_blocks.alias("block"), *_side("b", *fields)
        )

        a, b = col("a"), col("b")
        is_cross_component = (a.root != b.root) & (~a.outside | (a.node < b.node))
        is_first_bucket = col("bucket") == array_min(
            array_intersect(a.buckets, b.buckets)
        )
        joined = blocked.join(replicated, ["bucket", "block"])
        pairs = joined.filter(is_cross_component & self._plausible() & is_first_bucket)
        return pairs.select(b.node.alias("one"), a.node.alias("other"))


def _side(alias: str, *fields: str) -> list[Column]:
    """Return the columns for one side of a pair, with parity flattened for faster comparison."""
    words = [get("parity", i).alias(f"{alias}{i}") for i in range(_PARITY_WORDS)]
    return [struct("shingles", *fields).alias(alias), *words]


def _lowest_set_bit(bits: Column) -> Column:
    """Return the index of the lowest set bit. The sign bit is masked to avoid overflow."""
    return bit_count(bitwise_not(bits).bitwiseAND(bits.bitwiseAND(2**63 - 1) - 1))


def _pair_with_pivots(members: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Pair each text with the most central text in its buckets, usually the one it duplicates."""
    most_central = F.max(struct("centrality", "node")).alias("pivot")
    pivots = scratch.stage(members.groupBy("bucket").agg(most_central))
    pairs = members.join(pivots, "bucket").groupBy("node").agg(F.max("pivot")["node"])
    return pairs.toDF("one", "other").filter("one != other")


def _find_multi_component_members(
    df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return members of multi-component buckets, flagging those ``outside`` the largest one."""
    components = df.groupBy("bucket", "root").agg(count("*").alias("size"))
    bucket_stats = components.groupBy("bucket").agg(
        max_by("root", "size").alias("main"),
        F.sum("size").alias("members"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )
    members = df.join(scratch.stage(bucket_stats.filter("outsiders > 0")), "bucket")
    return scratch.stage(members.withColumn("outside", col("root") != col("main")))
