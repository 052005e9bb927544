"""Shared training utilities for data partitioning and early stopping."""

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor

from panelcast.columns import KEYS
from panelcast.errors import NoDataError
from panelcast.session import checkpoint

# Column names passed to Spark ML estimators.
ML_COLUMNS = {
    "featuresCol": "_inputs",
    "labelCol": "_label",
    "predictionCol": "predicted",
}

# The same features as a plain array, which avoids a round trip through a vector when predicting.
INPUT_ARRAY = "_input_array"

# Training runs hundreds of short stages, so a task must justify its overhead yet fit in memory.
_ROWS_OF_ONE_TASK = 2_000
_MAX_ROWS_PER_TASK = 500_000

# Tree training adds tasks in multiples of 12, which divides evenly across most core counts.
_TREE_TASKS_PER_WAVE = 12

# When partitioning by country, rows are co-located in buckets of this many years.
_YEARS_PER_BUCKET = 100

# Each fit caches its own copy of the data. Two copies fit at up to this many partitions per core.
_SHARED_PARTITIONS_PER_CORE = 2


def training_partition_count(num_rows: int) -> int:
    """Return the number of training partitions for ``num_rows``, independent of cluster size.

    Starts at 2 and grows with the square root of the row count, up to 500,000 rows per partition.
    """
    return math.ceil(
        max(2, math.sqrt(num_rows / _ROWS_OF_ONE_TASK), num_rows / _MAX_ROWS_PER_TASK)
    )


def tree_partition_count(num_rows: int) -> int:
    """Like ``training_partition_count``, but exceed 12 partitions only when memory requires it.

    Each task shuffles a full set of histograms at every level of every tree, regardless of its
    row count. Extra partitions therefore multiply the shuffle volume and task startup overhead.
    """
    return min(training_partition_count(num_rows), _max_tree_partitions(num_rows))


def _max_tree_partitions(num_rows: int) -> int:
    num_waves = math.ceil(num_rows / _MAX_ROWS_PER_TASK / _TREE_TASKS_PER_WAVE)
    return max(num_waves, 1) * _TREE_TASKS_PER_WAVE


def count_examples(df: DataFrame, kind: str = "rows") -> int:
    """Return the number of training rows, raising ``NoDataError`` if there are none."""
    num_rows = df.count()
    if not num_rows:
        raise NoDataError(f"There are no training {kind} to fit a model on.")
    return num_rows


def repartition_for_training(df: DataFrame, num_rows: int) -> DataFrame:
    """Deterministically repartition and sort a panel of ``num_rows`` by key, then checkpoint it.

    Tree estimators sample by partition and row position. This layout makes a seeded fit
    reproducible regardless of the cluster, the input's storage layout or other rows stored with it.
    """
    return _repartition_by_keys(df, tree_partition_count(num_rows))


def split_and_repartition(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows, each prepared as in ``repartition_for_training``.

    ``condition`` must never be null. Trees are fitted on both splits together, so they share one
    partition budget in proportion to their sizes. Large inputs are partitioned by country, since
    a country's rows take similar paths through a tree and are faster to process consecutively.
    """
    num_true, num_false = df.agg(count_if(condition), count_if(~condition)).first()
    budget = _max_tree_partitions(num_true + num_false)
    minimum = training_partition_count(0)
    quota = min(
        max(round(budget * num_true / (num_true + num_false or 1)), minimum),
        budget - minimum,
    )
    partition_counts = min(training_partition_count(num_true), quota), min(
        training_partition_count(num_false), budget - quota
    )
    bucket_keys = "country", floor(col("year") / _YEARS_PER_BUCKET)
    keys = bucket_keys if sum(partition_counts) >= _TREE_TASKS_PER_WAVE else KEYS
    return (
        _repartition_by_keys(df.filter(condition), partition_counts[0], keys),
        _repartition_by_keys(df.filter(~condition), partition_counts[1], keys),
    )


def _repartition_by_keys(
    df: DataFrame, num_partitions: int, keys: Sequence[Column | str] = KEYS
) -> DataFrame:
    return checkpoint(df.repartition(num_partitions, *keys).sortWithinPartitions(*KEYS))


def is_large(partitioned: DataFrame) -> bool:
    """Return whether the data has at least 12 partitions, which does not depend on the cluster."""
    return partitioned.rdd.getNumPartitions() >= _TREE_TASKS_PER_WAVE


def fits_at_once(partitioned: DataFrame) -> int:
    """Return how many models to fit concurrently on this cluster. Does not affect results."""
    limit = (
        _SHARED_PARTITIONS_PER_CORE
        * partitioned.sparkSession.sparkContext.defaultParallelism
    )
    return 2 if partitioned.rdd.getNumPartitions() <= limit else 1


def with_inputs(df: DataFrame, inputs: Column) -> DataFrame:
    """Add ``inputs`` as array and vector columns. Spark prunes whichever the model does not use."""
    input_array = inputs.cast("array<double>")
    return df.withColumns(
        {
            ML_COLUMNS["featuresCol"]: array_to_vector(input_array),
            INPUT_ARRAY: input_array,
        }
    )


def to_labelled_examples(df: DataFrame, inputs: Column, label: Column) -> DataFrame:
    """Select only the feature vector and label of each row."""
    return with_inputs(df, inputs).select(
        ML_COLUMNS["featuresCol"], label.cast("double").alias(ML_COLUMNS["labelCol"])
    )


def predict(model: Model, df: DataFrame, inputs: Column) -> DataFrame:
    """Add a ``predicted`` column using a Spark ML model fitted with ``ML_COLUMNS``."""
    return model.transform(with_inputs(df, inputs)).drop(
        ML_COLUMNS["featuresCol"], INPUT_ARRAY
    )


def find_best_iteration(errors: Sequence[float], patience: int) -> int:
    """Return the best iteration (1-based), stopping after ``patience`` in a row fail to improve."""
    best = 1
    for iteration, error in enumerate(errors, start=1):
        if iteration - best > patience:
            break
        if error < errors[best - 1]:
            best = iteration
    return best
