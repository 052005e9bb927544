"""Helpers for running Python code on Arrow batches in Spark tasks."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from panelcast.session import get_shared_dir
from panelcast.sources import folders

Batches = Iterator[pa.RecordBatch]


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was itself loaded from an archive."""
    package_dir = Path(__file__).parent
    path = f"{get_shared_dir(spark)}/{package_dir.name}-for-tasks.zip"
    file_system, hadoop_path = folders.locate(spark, path)
    if not package_dir.is_dir() or file_system.exists(hadoop_path):
        return

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    with closing(file_system.create(hadoop_path)) as file:
        file.write(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@cache
def expect_short_tasks() -> None:
    """Exclude the worker's existing objects from future garbage collection. Call within a task.

    A worker runs GC after every task, and scanning all imported modules can take longer than the
    task itself. This runs once per process, so garbage from later tasks is still collected.
    """
    gc.collect()
    gc.freeze()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_batch_udf(
    func: Callable[..., list], data_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF taking one array per column and returning one value per row."""
    _distribute_package(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def batch_udf(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    return batch_udf(*columns)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the result of ``func`` over all Arrow batches; return zeros for an empty DataFrame.

    Each partition computes a partial sum and a shuffle combines them element-wise, so only one
    array is collected to the driver, regardless of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "total": total[indices]})

    partial_sums = map_batches(df, sum_partition, "cell bigint, total double")
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return total
