"""Versioned storage for job output tables."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import MissingInputError
from panelcast.session import get_shared_dir
from panelcast.sources.folders import Version, VersionedFolder
from panelcast.sources.tables import Table


class Warehouse:
    """A collection of Parquet tables with atomic overwrites.

    Readers see the previous version until the new one is committed, so a job can safely fail at
    any point or overwrite a table that it reads. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Store tables under ``root``, defaulting to a new path in the cluster's shared directory."""
        self.spark = spark
        self.root = root or f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"

    def versions(self, table: Table) -> VersionedFolder:
        """Return the directory that holds all versions of the table."""
        return VersionedFolder(self.spark, f"{self.root}/{table.name}")

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self.versions(table).current() is not None

    def current(self, table: Table) -> Version:
        """Return the latest committed version, or raise an error naming the upstream job to run."""
        versions = self.versions(table)
        version = versions.current()
        if version is None:
            raise MissingInputError(versions.path, table.made_by)
        return version

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._read(table, self.current(table).path)

    def read_companion(self, table: Table, companion: Table) -> DataFrame:
        """Read the companion table stored with the latest committed version of ``table``."""
        return self._read(
            companion, f"{self.current(table).path}/_companion/{companion.name}"
        )

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        companion: tuple[Table, DataFrame] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and read back the new version.

        A ``companion`` table, such as the scaler used on the data, is part of the same commit.
        ``check`` validates the written data before the commit; if it raises, the table is unchanged.
        """

        def write_version(path: str) -> None:
            df.select(*table.columns).write.partitionBy(*partition_by).parquet(path)
            if companion:
                companion_table, companion_df = companion
                companion_df.write.parquet(f"{path}/_companion/{companion_table.name}")
            if check:
                check(self._read(table, path))

        return self._read(table, self.versions(table).replace(write_version).path)

    def _read(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(path).select(*table.columns)
