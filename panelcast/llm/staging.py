"""Stage intermediate tables as Parquet in the shared directory so they survive executor loss.

Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size
statistics, so small tables are broadcast and size estimates do not compound across iterations.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import default_setting, get_shared_dir
from panelcast.sources import folders

# Once a table is written, its upstream shuffle files are never read again and can be cleaned up.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A temporary staging directory, deleted on leaving its ``with`` block or application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._folder = folders.locate(spark, self._path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._folder, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._path}/{uuid.uuid4().hex}"
        with default_setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that is kept until the application exits."""
    return ScratchDirectory(df.sparkSession).stage(df)
