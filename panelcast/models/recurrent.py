"""Distributed training of the LSTM network using local updates and weight averaging.

Data is hash-partitioned by country. In each epoch, every task starts from the same weights and
runs minibatch Adam on its partition, then Spark averages the results. A country's embedding is
trained only in the partition holding its windows, so embeddings stay in a DataFrame and are never
collected. Each epoch is checkpointed and seeded, so losing an executor only reruns its tasks for
that epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    stddev_pop,
    struct,
)

from panelcast.models import lstm
from panelcast.models.training import (
    find_best_iteration,
    count_examples,
    training_partition_count,
)
from panelcast.reporting import report
from panelcast.session import checkpoint
from panelcast.tasks import map_batches

# Each epoch outputs one row per country with its embedding and one row per task with its weights.
_EPOCH_SCHEMA = (
    "country_id int, vector array<float>, trained bigint, watched bigint, loss double"
)

_PREDICTION_BATCH_SIZE = 512


@dataclass(frozen=True)
class RecurrentConfig:
    """Network architecture and training hyperparameters."""

    embedding_size: int = 8
    units: tuple[int, int, int] = (64, 32, 32)
    dropout: float = 0.2
    rate: float = 1e-3
    batch_size: int = 32
    max_epochs: int = 50
    patience: int = 5
    seed: int = 42


@dataclass(frozen=True)
class RecurrentModel:
    """Shared network weights and a DataFrame with one ``embedding`` per ``country_id``."""

    replica: "_Replica"
    embeddings: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        validation: DataFrame | None = None,
        settings: RecurrentConfig = RecurrentConfig(),
    ) -> "RecurrentModel":
        """Train on windows with a ``country_id`` and return the model from the best epoch.

        Training stops early when the validation loss has not improved for ``settings.patience``
        epochs. If there are no usable ``validation`` windows, the loss is evaluated on ``train``.
        """
        num_partitions = training_partition_count(count_examples(train, "windows"))
        val_df = None if validation is None else validation.dropna(subset="country_id")
        eval_df = train if val_df is None or val_df.isEmpty() else val_df
        countries = _windows_by_country(train, eval_df, num_partitions).persist()

        embeddings = countries.select(
            "country_id", _zero_embedding(settings).alias("embedding")
        )
        model = best_model = cls(
            _Replica.untrained(settings, _example_moments(train)), embeddings
        )
        losses: list[float] = []
        try:
            for epoch in range(settings.max_epochs + 1):
                loss, next_model = _run_epoch(model, countries, num_partitions, epoch)
                losses.append(loss)
                epochs_since_best = len(losses) - find_best_iteration(
                    losses, settings.patience
                )
                if epochs_since_best >= settings.patience:
                    break
                best_model, model = (
                    best_model if epochs_since_best else model
                ), next_model
        finally:
            countries.unpersist()

        report(
            "network_training",
            losses=losses,
            epochs_kept=len(losses) - 1 - epochs_since_best,
        )
        return best_model

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen countries use the initial zero embedding."""
        embedded = windows.join(self.embeddings, "country_id", "left").withColumn(
            "embedding", coalesce("embedding", _zero_embedding(self.replica.settings))
        )
        schema = embedded.withColumn("predicted", lit(None).cast("double")).schema
        return map_batches(embedded, self.replica.predict, schema).drop("embedding")


def _zero_embedding(settings: RecurrentConfig) -> Column:
    return array_repeat(lit(0).cast("float"), settings.embedding_size)


def _example_array() -> Column:
    """Return a window's flattened features followed by its target."""
    return concat(flatten("features"), array("target")).cast("array<float>")


def _example_moments(train: DataFrame) -> np.ndarray:
    """Return the window length, mean and standard deviation for each position in an example."""
    exploded = train.select(
        size("features").alias("years"), posexplode_outer(_example_array())
    )
    moments = exploded.groupBy("pos").agg(F.max("years"), avg("col"), stddev_pop("col"))
    return np.array(sorted(moments.collect()), np.float32)[:, 1:]


def _windows_by_country(
    train: DataFrame, eval_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Group training and evaluation examples by country; each set has at most one per year."""
    year_example = struct("year", _example_array().alias("example"))
    combined = train.select("country_id", year_example.alias("train")).unionByName(
        eval_df.select("country_id", year_example.alias("watched")),
        allowMissingColumns=True,
    )
    aggs = [
        sort_array(collect_list(c))["example"].alias(c) for c in ("train", "watched")
    ]
    return (
        combined.repartition(num_partitions, "country_id")
        .groupBy("country_id")
        .agg(*aggs)
    )


def _run_epoch(
    model: RecurrentModel, countries: DataFrame, num_partitions: int, epoch: int
) -> tuple[float, RecurrentModel]:
    """Evaluate and train in one pass, returning the loss of ``model`` and the updated model."""
    replica = replace(model.replica, epoch=epoch)
    embedded = countries.join(model.embeddings, "country_id", "left")
    # Keep each replica's data the same if the join changed the partitioning. Usually no shuffle.
    partitioned = embedded.repartition(
        num_partitions, "country_id"
    ).sortWithinPartitions("country_id")
    epoch_df = checkpoint(map_batches(partitioned, replica.train, _EPOCH_SCHEMA))

    averaged = (
        epoch_df.filter("country_id IS NULL")
        .select(
            "trained", "watched", "loss", posexplode("vector").alias("place", "weight")
        )
        .groupBy("place")
        .agg(
            (F.sum(col("weight") * col("trained")) / F.sum("trained")).alias("weight"),
            (F.sum("loss") / F.sum("watched")).alias("loss"),
        )
        .toArrow()
        .sort_by("place")
    )
    next_model = RecurrentModel(
        replace(replica, weights=averaged["weight"].to_numpy().astype(np.float32)),
        epoch_df.dropna(subset="country_id").selectExpr(
            "country_id", "vector AS embedding"
        ),
    )
    return averaged["loss"][0].as_py(), next_model


@dataclass(frozen=True)
class _Replica:
    """Model state sent to each task: the weights and standardisation statistics."""

    settings: RecurrentConfig
    years: int
    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray | None = None
    epoch: int = 0

    @classmethod
    def untrained(cls, settings: RecurrentConfig, moments: np.ndarray) -> "_Replica":
        years, means, stds = moments.T
        replica = cls(settings, int(years[0]), means, np.where(stds > 1e-6, stds, 1))
        network = replica._network().initialise(np.random.default_rng(settings.seed))
        return replace(replica, weights=network.weights)

    def train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = self.settings
        rng = np.random.default_rng(
            [settings.seed, self.epoch, TaskContext.get().partitionId()]
        )
        eval_network = self._network()
        network = self._network()
        optimiser = lstm.Adam(network.weights, settings.rate)
        num_train, num_eval, loss = 0, 0, 0.0

        for batch in batches:
            embeddings = _lists_to_matrix(batch["embedding"], settings.embedding_size)
            country_idx, features, targets = self._examples(batch["watched"])
            errors = (
                self._predictions(eval_network, features, embeddings[country_idx])
                - targets
            )
            num_eval = num_eval + len(errors)
            loss = loss + float(errors @ errors)

            country_idx, features, targets = self._examples(batch["train"])
            embedding_optimiser = lstm.Adam(embeddings, settings.rate)
            order = rng.permutation(len(country_idx))
            for start in range(0, len(order), settings.batch_size):
                indices = order[start : start + settings.batch_size]
                windows = self._windows(
                    features[indices], embeddings[country_idx[indices]]
                )
                _, grad_weights, grad_windows = network.gradients(
                    windows, targets[indices], settings.dropout, rng
                )
                optimiser.step(grad_weights)
                unique_idx, inverse = np.unique(
                    country_idx[indices], return_inverse=True
                )
                grad_embeddings = np.zeros_like(embeddings[unique_idx])
                np.add.at(
                    grad_embeddings,
                    inverse,
                    grad_windows[:, :, -settings.embedding_size :].sum(1),
                )
                embedding_optimiser.step(grad_embeddings, unique_idx)
            num_train += len(order)
            yield _build_epoch_batch(
                batch["country_id"].to_pylist(), embeddings, 0, 0, 0.0
            )

        yield _build_epoch_batch(
            [None], network.weights[None], num_train, num_eval, loss
        )

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = self._network()
        for batch in batches:
            raw = _lists_to_matrix(batch["features"], len(self.centres) - 1)
            features = (raw - self.centres[:-1]) / self.spreads[:-1]
            embeddings = _lists_to_matrix(
                batch["embedding"], self.settings.embedding_size
            )
            scaled = self._predictions(network, features, embeddings).astype(np.float64)
            predicted = scaled * self.spreads[-1] + self.centres[-1]
            yield batch.append_column("predicted", pa.array(predicted))

    def _network(self) -> lstm.Network:
        input_size = (
            len(self.centres) - 1
        ) // self.years + self.settings.embedding_size
        return lstm.Network(input_size, self.settings.units, self.weights)

    def _examples(
        self, by_country: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each example's country index in the batch and standardised features and target."""
        scaled = (
            _lists_to_matrix(by_country, len(self.centres)) - self.centres
        ) / self.spreads
        return (
            by_country.value_parent_indices().to_numpy(),
            scaled[:, :-1],
            scaled[:, -1],
        )

    def _windows(self, features: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Reshape flat features into yearly time steps and append the country embedding to each."""
        repeated = np.repeat(embeddings[:, None], self.years, axis=1)
        return np.concatenate(
            [features.reshape(len(features), self.years, -1), repeated], axis=2
        )

    def _predictions(
        self, network: lstm.Network, features: np.ndarray, embeddings: np.ndarray
    ) -> np.ndarray:
        predictions = np.zeros(len(features), np.float32)
        for start in range(0, len(features), _PREDICTION_BATCH_SIZE):
            rows = slice(start, start + _PREDICTION_BATCH_SIZE)
            predictions[rows] = network.predict(
                self._windows(features[rows], embeddings[rows])
            )
        return predictions


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Flatten nested Arrow lists into a matrix with ``width`` columns."""
    while pa.types.is_list(lists.type):
        lists = lists.flatten()
    return lists.to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, width)


def _build_epoch_batch(
    country_ids: list[int | None],
    vectors: np.ndarray,
    num_train: int,
    num_eval: int,
    loss: float,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "country_id": pa.array(country_ids, pa.int32()),
            "vector": pa.array(list(vectors), pa.list_(pa.float32())),
            "trained": pa.repeat(num_train, len(vectors)),
            "watched": pa.repeat(num_eval, len(vectors)),
            "loss": pa.repeat(loss, len(vectors)),
        }
    )
