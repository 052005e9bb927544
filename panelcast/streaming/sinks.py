"""Exactly-once streaming sinks backed by warehouse tables.

Each batch is committed under its batch ID, with a manifest of the directories that make up the
table at that version. Replaying a batch after a restart is therefore idempotent, and readers never
scan the table's history. A stream deletes the directories that it has itself superseded.
"""

import json
from collections.abc import Mapping, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

from panelcast.errors import MissingInputError
from panelcast.functions.literals import create_local_df
from panelcast.operators.joins import filter_by_keys
from panelcast.session import checkpoint
from panelcast.sources import folders
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse

# Number of directories that triggers compaction; this bounds how many a reader has to open.
COMPACTION_INTERVAL = 16

_LAYOUT = "_LAYOUT"

# Lists of directory names, oldest first: one list per size tier or per bucket.
Layout = list[list[str]]


class _BatchTable:
    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = warehouse.spark
        self._table = table
        self._versions = warehouse.versions(table)
        self._compact_every = compact_every

    def _layout(self, before: int | None) -> Layout:
        version = next(self._versions.newest_first(before), None)
        if version is None:
            return []
        if not (
            manifest := folders.read_text(self._spark, f"{version.path}/{_LAYOUT}")
        ):
            raise MissingInputError(f"{version.path}/{_LAYOUT}", self._table.made_by)
        return json.loads(manifest)

    def _publish(
        self,
        batch_id: int,
        df: DataFrame,
        retained: Layout,
        target_indices: Sequence[int],
        *partition_by: str,
    ) -> None:
        """Commit ``df`` as a new directory, added to the ``retained`` lists at ``target_indices``."""

        def write(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            layout = [
                names + [basename(path)] * (i in target_indices)
                for i, names in enumerate(retained)
            ]
            folders.write_text(self._spark, f"{path}/{_LAYOUT}", json.dumps(layout))

        self._versions.publish(
            batch_id, write, {name for names in retained for name in names}
        )
        self._versions.prune_own()

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_local_df(self._spark, [], self._table.schema)
        reader = self._spark.read.schema(self._table.schema)
        return reader.parquet(*[f"{self._versions.path}/{name}" for name in names])


class AppendTable(_BatchTable):
    """An append-only table.

    Size-tiered compaction merges small directories into progressively larger ones, so a row is
    rewritten only a logarithmic number of times.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, compacting any tiers that it fills."""
        tiers = self._layout(before=batch_id)
        tier = 0
        to_compact = []
        while tier < len(tiers) and len(tiers[tier]) + 1 >= self._compact_every:
            to_compact, tiers[tier] = to_compact + tiers[tier], []
            tier += 1
        if tier == len(tiers):
            tiers.append([])
        combined = df.select(*self._table.columns).unionByName(self._scan(to_compact))
        self._publish(batch_id, combined, tiers, [tier])

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(
            [name for names in self._layout(before=None) for name in names]
        )


class UpsertTable(_BatchTable):
    """A table with one row per key, hash-bucketed on the first key column.

    A batch writes only the rows that it changes, and reads and compacts only the affected
    buckets. The number of buckets is fixed by the first batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        keys: Sequence[str],
        buckets: int = 1,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(warehouse, table, compact_every)
        self._keys, self._buckets = list(keys), buckets

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch by key and return the upserted rows."""
        layout = self._layout(before=batch_id) or [[] for _ in range(self._buckets)]
        changes = checkpoint(df.select(*self._table.columns))
        affected = self._touched(changes, layout)
        to_compact = {
            i: names
            for i, names in affected.items()
            if len(names) >= self._compact_every
        }

        unchanged = self._merged(to_compact).join(changes, self._keys, "left_anti")
        bucketed = changes.unionByName(unchanged).withColumn(
            "bucket", self._bucket(layout)
        )
        retained = [[] if i in to_compact else names for i, names in enumerate(layout)]
        self._publish(
            batch_id,
            bucketed.hint("rebalance", "bucket"),
            retained,
            list(affected),
            "bucket",
        )
        return changes

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ID ``before``.

        If given, ``matching`` filters the rows by key. Its columns must be a prefix of the keys.
        """
        layout = self._layout(before)
        if matching is None or not layout:
            return self._merged(dict(enumerate(layout)))
        return self._merged(self._touched(matching, layout), matching)

    def _bucket(self, layout: Layout) -> Column:
        return pmod(xxhash64(self._keys[0]), len(layout))

    def _touched(self, df: DataFrame, layout: Layout) -> dict[int, list[str]]:
        return {
            i: layout[i]
            for (i,) in df.select(self._bucket(layout)).distinct().collect()
        }

    def _merged(
        self, buckets: Mapping[int, list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan([f"{name}/bucket={i}" for i in buckets for name in buckets[i]])
        needs_dedup = any(len(names) > 1 for names in buckets.values())
        if needs_dedup:
            df = df.withColumn("_file", col("_metadata.file_path"))
        if matching is not None:
            df = filter_by_keys(df, matching)
        if needs_dedup:
            newest_first = Window.partitionBy(*self._keys).orderBy(desc("_file"))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return df.select(*self._table.columns)
