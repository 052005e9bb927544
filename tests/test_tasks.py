"""Tests for Python task helpers: summing across partitions and shipping the package to executors."""

import zipfile

import numpy as np
from pyspark import SparkFiles

from panelcast.tasks import sum_over_batches


def _count_and_sum(df):
    return sum_over_batches(
        df, lambda batch: np.array([len(batch), np.sum(batch[0].to_numpy())]), (2,)
    )


def test_sums_cover_every_partition(spark):
    assert _count_and_sum(spark.range(100, numPartitions=7)).tolist() == [100, 4_950]
    assert _count_and_sum(spark.range(0)).tolist() == [0, 0]


def test_executor_archive_contains_only_panelcast_package(spark):
    _count_and_sum(spark.range(1))
    with zipfile.ZipFile(SparkFiles.get("panelcast-for-tasks.zip")) as archive:
        assert "panelcast/tasks.py" in archive.namelist()
        assert all(name.startswith("panelcast/") for name in archive.namelist())
