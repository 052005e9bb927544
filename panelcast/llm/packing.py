"""Pack tokenized documents into fixed-capacity training sequences with little padding."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.bin_slack import pack_bins
from panelcast.llm.documents import find_hot_keys, text_of
from panelcast.llm.tokens import ID_BYTES, Encoder, pack_ids, worker_encoder
from panelcast.tasks import Batches, map_batches

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)

_SEQUENCES_PER_BATCH = 256

_MEGABYTE = 2**20
_MAX_SHARD_MEGABYTES = 512

# Minimum row count for a doc_id to be salted. Below it, all of the id's rows go to one shard.
_HOT_ID_ROW_THRESHOLD = 1_000


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        head = self._replace(ids=self.ids[: length * ID_BYTES])
        return head, self._replace(
            start=self.start + length, ids=self.ids[length * ID_BYTES :]
        )


@dataclass(frozen=True)
class Packer:
    """Packs documents, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    A long document is split into full sequences and a remainder. Remainders are bin-packed by
    minimum bin slack in pools of about ``pool_tokens`` tokens, which bounds task memory. If whole
    remainders cannot fill a sequence to within ``max_slack``, another is split to fill it. Set
    ``max_slack`` to ``capacity`` to never split a document that fits in one sequence.
    """

    vocabulary_file: str
    end_id: int
    capacity: int = 2048
    max_slack: int = 16
    pool_tokens: int = 8_000_000

    def pieces(self, docs: DataFrame, shards: int | None = None) -> DataFrame:
        """Return one row per packed piece, with its ``ids`` encoded as little-endian uint32.

        A piece holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``,
        and is placed at ``offset`` in sequence ``sequence_id``. Input rows are not deduplicated.
        An empty text produces only ``end_id``.

        Texts are hash-partitioned by id in a single shuffle into ``shards`` that are packed
        independently. The default shard count is the square root of the corpus size in MB, raised
        as needed to average at most 512 MB per shard, so the result does not depend on the cluster.
        """
        vocabulary = Path(self.vocabulary_file).read_text(encoding="utf-8")
        vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def pack_shard(batches: Batches) -> Batches:
            pools = self._pools(batches, worker_encoder(vocabulary_broadcast))
            sequences = enumerate(chain.from_iterable(map(self.arrange, pools)))
            return map(_to_record_batch, batched(sequences, _SEQUENCES_PER_BATCH))

        packed = map_batches(
            _shard_documents(docs, shards),
            pack_shard,
            from_arrow_schema(_PIECES_SCHEMA),
        )
        shard_offset = shiftleft(spark_partition_id().cast("bigint"), 32)
        return packed.withColumn("sequence_id", shard_offset + col("sequence_id"))

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return the ``ids``, piece ``offsets`` and unpadded ``length`` of each ``sequence_id``.

        Sequences are padded to capacity unless their length is a power of two.
        """
        sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
        grouped = pieces.groupBy("sequence_id").agg(
            sorted_pieces.alias("pieces"), F.sum("length").alias("length")
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        pad_to = when(bit_count("length") == 1, col("length")).otherwise(self.capacity)
        return grouped.select(
            "sequence_id",
            rpad(ids, (pad_to * ID_BYTES).cast("int"), lit(pack_ids([pad_id]))).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            "length",
        )

    def arrange(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack one pool of whole documents and yield the resulting sequences."""
        by_length = defaultdict(list)
        for remainder in documents:
            while remainder.length > self.capacity:
                full_piece, remainder = remainder.cut(self.capacity)
                yield [full_piece]
            by_length[remainder.length].append(remainder)

        underfilled = []
        counts = {length: len(pieces) for length, pieces in by_length.items()}
        for lengths in pack_bins(counts, self.capacity):
            sequence = [by_length[length].pop() for length in lengths]
            if self._slack(sequence) <= self.max_slack:
                yield sequence
            else:
                underfilled.append(sequence)
        yield from self._top_up(sorted(underfilled, key=self._slack))

    def _top_up(self, underfilled: list[list[Piece]]) -> Iterator[list[Piece]]:
        """Fill the fullest sequences with tokens from the emptiest. Expects fullest-first order."""
        for sequence in underfilled:
            while (slack := self._slack(sequence)) and underfilled[-1] is not sequence:
                head, remainder = underfilled[-1].pop().cut(slack)
                sequence.append(head)
                if remainder.length:
                    underfilled[-1].append(remainder)
                elif not underfilled[-1]:
                    underfilled.pop()
            yield sequence

    def _slack(self, sequence: list[Piece]) -> int:
        return self.capacity - sum(piece.length for piece in sequence)

    def _pools(self, batches: Batches, encoder: Encoder) -> Iterator[list[Piece]]:
        pool = []
        token_count = 0
        end_token = pack_ids([self.end_id])
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += end_token
                pool.append(Piece(doc_id, 0, len(ids) // ID_BYTES, memoryview(ids)))
                token_count += pool[-1].length
                if token_count >= self.pool_tokens:
                    yield pool
                    pool, token_count = [], 0
        if pool:
            yield pool


def _shard_documents(docs: DataFrame, shards: int | None) -> DataFrame:
    """Repartition documents into shards, sorted so that row order is stable across task retries."""
    df = docs.select(
        col("doc_id").cast("bigint"),
        text_of().alias("text"),
        xxhash64("doc_id").alias("key"),
    )
    row_count, text_bytes = df.agg(count("*"), F.sum(octet_length("text"))).first()
    size_mb = (row_count + (text_bytes or 0)) / _MEGABYTE
    shards = shards or math.ceil(
        max(1, math.sqrt(size_mb), size_mb / _MAX_SHARD_MEGABYTES)
    )

    flagged = df.join(
        find_hot_keys(df.select("key"), row_count, _HOT_ID_ROW_THRESHOLD), "key", "left"
    )
    salted = flagged.withColumn("salt", when(col("frequent"), spark_partition_id()))
    sharded = salted.repartition(shards, "key", "salt")
    return sharded.sortWithinPartitions("key", "doc_id", "text").select(
        "doc_id", "text"
    )


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for seq_id, sequence in sequences:
        offset = 0
        for piece in sequence:
            metadata = (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.doc_tokens,
                seq_id,
                offset,
            )
            # Copy to bytes: Arrow would never release a memoryview, leaking the whole document.
            rows.append((*metadata, piece.ids.tobytes()))
            offset += piece.length
    return pa.record_batch(list(map(list, zip(*rows))), _PIECES_SCHEMA)
