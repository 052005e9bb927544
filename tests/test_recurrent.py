"""Test LSTM gradients and distributed training across partitions."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, var_pop
from panelcast.models.lstm import Network
from panelcast.models.recurrent import RecurrentConfig, RecurrentModel
from panelcast.plans import forecasts
from tests.support import rows_of, to_pandas

TINY_NETWORK = RecurrentConfig(units=(8, 8, 8), dropout=0.0, rate=0.02, max_epochs=6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    units = (4, 3, 3)
    weights = rng.normal(0, 0.5, Network(2, units).weights.size)
    windows = rng.normal(size=(6, 5, 2))
    targets = rng.normal(size=6)

    def compute_gradients():
        dropout_rng = np.random.default_rng(1)
        return Network(2, units, weights).gradients(windows, targets, 0.2, dropout_rng)

    loss, *gradients = compute_gradients()
    for values, gradient in zip((weights, windows), gradients):
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-7
            assert (compute_gradients()[0] - loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )
            values[idx] -= 1e-7


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic windows whose target is the oldest value plus a per-country offset."""
    country_id, year = np.divmod(np.arange(2_400), 120)
    features = np.random.default_rng(2).normal(size=(len(year), 5, 1))
    columns = {
        "country_id": country_id.astype("int32"),
        "year": year,
        "features": features.tolist(),
        "target": features[:, 0, 0] + 2 * (country_id % 2),
    }
    return spark.createDataFrame(pa.table(columns))


def test_network_learns_from_history_and_country(planted, reported):
    train_df = planted.where("year < 100")
    validation_df = planted.where("year >= 100")
    model = RecurrentModel.fit(train_df, validation_df, TINY_NETWORK)
    predictions = to_pandas(model.predict(validation_df), ["country_id", "year"])
    mse = ((predictions.target - predictions.predicted) ** 2).mean()
    assert mse < 0.2 * predictions.target.var()

    (training_report,) = reported("network_training")
    assert training_report["epochs_kept"] == np.argmin(training_report["losses"])
    (variance,) = train_df.agg(var_pop("target")).first()
    assert mse == pytest.approx(min(training_report["losses"]) * variance, rel=1e-3)


def test_training_stops_early_when_validation_loss_increases(planted, reported):
    inverted_target_df = planted.withColumn("target", 2 - col("target"))
    config = RecurrentConfig(units=(8, 8, 8), rate=0.02, patience=2)
    model = RecurrentModel.fit(planted, inverted_target_df, config)
    (training_report,) = reported("network_training")
    assert (training_report["epochs_kept"], len(training_report["losses"])) == (0, 3)

    unseen_country_df = planted.limit(1).withColumn("country_id", lit(None).cast("int"))
    assert np.isfinite(model.predict(unseen_country_df).first().predicted)


def test_gdp_forecast_accepts_recurrent_learner(spark, tiny_dir):
    learner = partial(RecurrentModel.fit, settings=TINY_NETWORK)
    forecasts_df = forecasts.train_and_forecast_gdp(spark, tiny_dir, learner=learner)
    predictions = rows_of(forecasts_df.where("status = 'ok'"), "forecast_gdp")
    assert predictions and all(1e8 < value < 1e13 for (value,) in predictions)
