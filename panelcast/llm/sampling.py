"""Draw a size-limited sample of labelled texts for training a neural network."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from panelcast.llm.documents import text_of
from panelcast.llm.staging import ScratchDirectory
from panelcast.operators.joins import lookup_join


@dataclass(frozen=True)
class SampleBound:
    """Upper limits on the number of ``rows`` and ``megabytes`` of text in a training sample."""

    rows: int
    megabytes: float

    def draw(self, docs: DataFrame, labels: DataFrame) -> pa.Table:
        """Collect the ``doc_id``, ``label`` and full ``text`` of a sample within the limits.

        Rows are ranked by a hash of the id multiplied by their class size, so classes are roughly
        balanced and the sample is the same on any cluster. Null ids and labels are dropped. If an
        id has multiple labels or texts, the maximum is used.
        """
        max_bytes = int(self.megabytes * 2**20)
        with ScratchDirectory(docs.sparkSession) as scratch:
            labelled = labels.dropna(subset=["doc_id", "label"]).join(
                docs, "doc_id", "left_semi"
            )
            labelled = scratch.stage(
                labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
            )
            with_counts = lookup_join(
                labelled, labelled.groupBy("label").count(), ["label"], "inner"
            )
            id_hash = shiftrightunsigned(xxhash64(lit("sample"), "doc_id"), 1).cast(
                "double"
            )
            ranked = with_counts.select(
                "doc_id", "label", (id_hash * col("count")).alias("rank")
            )
            candidates = broadcast(ranked.orderBy("rank", "doc_id").limit(self.rows))

            texts = docs.select("doc_id", text_of().alias("text")).join(
                candidates, "doc_id"
            )
            eligible = texts.filter(octet_length("text") <= max_bytes)
            by_id = eligible.groupBy("rank", "doc_id", "label")
            deduped = scratch.stage(by_id.agg(F.max("text").alias("text")))

            sizes = deduped.select("rank", "doc_id", octet_length("text").alias("size"))
            running_total = F.sum("size").over(Window.orderBy("rank", "doc_id"))
            selected = sizes.withColumn("so_far", running_total).filter(
                col("so_far") <= max_bytes
            )
            sample = deduped.join(broadcast(selected), "doc_id", "left_semi")
            return sample.select("doc_id", "label", "text").toArrow().sort_by("doc_id")
