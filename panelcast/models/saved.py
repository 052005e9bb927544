"""A linear forecast model that is persisted as a table and applied without retraining."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expm1, flatten, lit, signum, when, zip_with

from panelcast.errors import PanelcastError
from panelcast.functions.literals import constant, create_local_df
from panelcast.functions.scalars import signed_log
from panelcast.sources.tables import Table
from panelcast.sources.warehouse import Warehouse

SAVED_MODEL = Table(
    "forecast_model",
    {
        "target": "string",
        "inputs": "array<string>",
        "window": "int",
        "intercept": "double",
        "weights": "array<double>",
        "transformation": "string",
    },
    made_by="refresh_forecasts_from_saved_model",
)


@dataclass(frozen=True)
class SavedModel:
    """A linear model with one weight per input for each row of the window, oldest row first."""

    target: str
    inputs: Sequence[str]
    window: int
    intercept: float
    weights: Sequence[float]
    transformation: str = "signed_log"

    def store(self, warehouse: Warehouse) -> None:
        """Write this model to the warehouse, overwriting the existing one."""
        model_df = create_local_df(warehouse.spark, [astuple(self)], SAVED_MODEL.schema)
        warehouse.overwrite(SAVED_MODEL, model_df)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "SavedModel":
        """Load the most recently stored model."""
        model = cls(*warehouse.read(SAVED_MODEL).first())
        if model.transformation != cls.transformation:
            raise PanelcastError(
                f"The stored model needs the unknown {model.transformation}."
            )
        return model

    def forecast(self, window: Column) -> Column:
        """Forecast the next target from a window, both in original units; null if not finite."""
        weights = constant(list(self.weights), "array<double>")
        terms = zip_with(
            flatten(window), weights, lambda x, weight: signed_log(x) * weight
        )
        return aggregate(
            terms, lit(self.intercept), lambda acc, x: acc + x, _invert_signed_log
        )


def _invert_signed_log(compressed: Column) -> Column:
    magnitude = expm1(F.abs(compressed))
    return when(magnitude < float("inf"), signum(compressed) * magnitude)
