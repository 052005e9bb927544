"""Label encoding with contiguous ids. Classes stay in a DataFrame, regardless of cardinality."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from panelcast.errors import UnseenLabelError
from panelcast.operators.ordering import with_row_index

_MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class LabelEncoder:
    """Maps the distinct values of ``column`` to zero-based ids, in code point order."""

    column: str
    classes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, column: str = "country") -> "LabelEncoder":
        """Fit the encoder on the distinct labels in ``train_df``."""
        id_column = f"{column}_id"
        indexed_df = with_row_index(
            train_df.select(column).distinct(), [column], id_column
        )
        return cls(column, indexed_df.withColumn(id_column, col(id_column).cast("int")))

    def class_count(self) -> int:
        """Return the number of classes."""
        return self.classes.count()

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct labels in ``df`` that were not seen during fitting."""
        return (
            df.select(self.column)
            .distinct()
            .join(self.classes, self.column, "left_anti")
        )

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``<column>_id``. Unseen labels get a null id, or raise an error if ``strict``."""
        if strict and (
            examples := self.unseen(df).orderBy(self.column).take(_MAX_ERROR_EXAMPLES)
        ):
            labels = ", ".join(repr(label) for (label,) in examples)
            raise UnseenLabelError(
                f"Values of {self.column} unseen in train, such as {labels}"
            )
        return df.join(self.classes, self.column, "left")

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot encoding: its size (``width``) and active indices (``hot_places``).

        The first class is dropped. Both it and unseen labels encode as all zeros, so the layout
        always matches the training data.
        """
        class_id = col(f"{self.column}_id")
        indices = when(class_id > 0, array(class_id - 1)).otherwise(
            array().cast("array<int>")
        )
        width = lit(max(self.class_count() - 1, 0))
        return self.encode(df).select(
            *df.columns, width.alias("width"), indices.alias("hot_places")
        )
