"""Incremental means that support adding and removing values without accumulating rounding error.

Subtracting a huge erroneous value from a floating-point sum does not recover the precision lost
by adding it. Each double is therefore encoded as an integer number of ``steps`` of a power-of-two
``unit``, and steps are summed as integers, one sum per unit. There are only about 2,100 units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
)

MEAN_COLUMNS = {
    "value_count": "bigint",
    "mean_value": "double",
    "sums": "array<struct<unit: double, steps: decimal(38, 0), terms: bigint>>",
}

# A double has 52 fraction bits; two extra bits guard against log2 rounding up.
_BINARY_PLACES = 54
_MIN_EXPONENT = -1074


def update_running_means(
    means_df: DataFrame, added_df: DataFrame, removed_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``MEAN_COLUMNS`` after adding and removing the given finite values."""
    sums_df = (
        means_df.select(*by, inline("sums"))
        .unionByName(_to_signed_terms(added_df, by, +1))
        .unionByName(_to_signed_terms(removed_df, by, -1))
        .groupBy(*by, "unit")
        .agg(F.sum("steps").alias("steps"), F.sum("terms").alias("terms"))
        .filter("terms > 0")
    )
    total = F.sum(col("steps").cast("double") * col("unit"))
    return sums_df.groupBy(*by).agg(
        F.sum("terms").alias("value_count"),
        (total / F.sum("terms")).alias("mean_value"),
        collect_list(struct("unit", "steps", "terms")).alias("sums"),
    )


def _to_signed_terms(df: DataFrame, by: Sequence[str], sign: int) -> DataFrame:
    exponent = floor(log2(F.abs("value"))) - _BINARY_PLACES
    unit = F.pow(lit(2.0), greatest(exponent, lit(_MIN_EXPONENT)))
    steps = (col("value") / col("unit")).cast("bigint") * sign
    return df.withColumn("unit", unit).select(
        *by,
        "unit",
        steps.cast("decimal(38, 0)").alias("steps"),
        lit(sign).alias("terms")
    )
