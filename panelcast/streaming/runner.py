"""Reads a table's files as a stream and feeds the micro-batches to a job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import default_setting
from panelcast.sources import folders
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, e.g. "1 minute".

    Without ``poll_every`` a stream stops once it has caught up, which suits a scheduled run.
    ``buckets`` is the bucket count for tables that grow with the number of countries. With more
    buckets, a small batch reads less data, but a large batch writes more files.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None
    buckets: int = 16


def read_stream(
    spark: SparkSession, table: Table, data_dir: str, config: Pace
) -> DataFrame:
    """Read the table's Parquet files as a stream, using its declared schema."""
    path = table.locate(spark, data_dir)
    if folders.is_file(spark, path):
        # The file source accepts directories and glob patterns, but not a single file path.
        path = f"{data_dir}/{{{table.name}.parquet}}"

    reader = spark.readStream.schema(table.schema)
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    return reader.parquet(path)


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    output: Table,
    config: Pace,
) -> None:
    """Call ``on_batch`` with each micro-batch's new or updated rows, resuming from the checkpoint.

    On restart, Spark replays any unfinished batch with the same batch ID.
    """
    trigger = (
        {"processingTime": config.poll_every}
        if config.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{output.name}")
        .trigger(**trigger)
    )

    # State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
    with default_setting(stream.sparkSession, _STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
