"""Structured logging of job diagnostics: row counts, dropped features and model scores."""

import json
import logging
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

_LOG = logging.getLogger("panelcast.report")


def report(topic: str, **facts: Any) -> None:
    """Log one line of JSON, exposing ``topic`` and ``facts`` to handlers as record attributes.

    Use this only for payloads of bounded size. Lists that grow with the data belong in tables.
    """
    _LOG.info("%s %s", topic, json.dumps(facts), extra={"topic": topic, "facts": facts})


class Tally:
    """Collects row counts during a write or checkpoint, avoiding an extra pass over the data."""

    def __init__(self, conditions: Mapping[str, Column]):
        self._conditions = conditions
        self._observation = Observation()

    @classmethod
    def of_values(cls, column: str, values: Iterable[str]) -> "Tally":
        """Create a tally that counts rows for each of the given values of ``column``."""
        return cls({value: col(column) == value for value in values})

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df`` so that the first action collects the counts.

        Do not shuffle downstream: Spark discards the observed metrics if the shuffle is empty.
        """
        counts = [
            count_if(condition).alias(name)
            for name, condition in self._conditions.items()
        ]
        return df.observe(self._observation, *counts)

    def counts(self) -> dict[str, int]:
        """Return the row count for each condition, blocking until the action completes."""
        return dict.fromkeys(self._conditions, 0) | self._observation.get
