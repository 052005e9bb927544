"""Chronological splits by year, which prevent future data from leaking into training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class YearSplit:
    """A chronological split into training, optional validation, and test years."""

    train_through: int
    validate_through: int | None = None

    def label(self, df: DataFrame) -> DataFrame:
        """Insert a ``split`` column ('train', 'val' or 'test') immediately after ``year``."""
        year = col("year")
        split = when(year <= self.train_through, "train")
        if self.validate_through is not None:
            split = split.when(year <= self.validate_through, "val")
        columns = df.columns
        index = columns.index("year") + 1
        return df.select(
            *columns[:index], split.otherwise("test").alias("split"), *columns[index:]
        )

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows, using a filter that supports predicate pushdown."""
        return df.filter(col("year") <= self.train_through)

    def held_out(self, df: DataFrame) -> DataFrame:
        """Return all rows after the training years."""
        return df.filter(col("year") > self.train_through)


# The daily run trains on as many years as possible; the studies use a longer holdout period.
DAILY_SPLIT = YearSplit(train_through=2018)
STUDY_SPLIT = YearSplit(train_through=2015)
THREE_WAY_SPLIT = YearSplit(train_through=2015, validate_through=2018)
