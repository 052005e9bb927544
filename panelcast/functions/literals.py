"""Helpers for passing small driver-side values, such as fitted parameters, to Spark."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, try_element_at
from pyspark.sql.types import StructType


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single array, map or struct literal."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_number(key: Column, mapping: Mapping[str, float]) -> Column:
    """Look up each row's ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(constant(dict(mapping), "map<string, double>"), key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker to scan."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)
