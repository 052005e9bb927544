"""Window expressions for time series.

Each takes the window that orders the series, so it works for any entity and period. Expressions
over the same window share one shuffle and one sort. Offsets are row-based, so missing years are
not treated as gaps.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    lag,
    last,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.functions.scalars import flag

# Tolerance that keeps floating-point error from being flagged as a shock.
_SHOCK_MARGIN = 1e-9


@dataclass(frozen=True)
class SeriesSpec:
    """The partition columns and ordering column of a time series.

    A series has one row per period, so window partition size is bounded by the number of periods,
    regardless of the number of series. Aggregate event logs to that grain before windowing.
    """

    entity: tuple[str, ...]
    period: str = "year"

    def oldest_first(self) -> WindowSpec:
        """Return a window partitioned by entity and ordered by period ascending."""
        return Window.partitionBy(*self.entity).orderBy(self.period)

    def newest_first(self) -> WindowSpec:
        """Return a window partitioned by entity and ordered by period descending."""
        return Window.partitionBy(*self.entity).orderBy(desc(self.period))


BY_COUNTRY = SeriesSpec(("country",))
BY_COUNTRY_AND_SPLIT = SeriesSpec(("country", "split"))
BY_COUNTRY_AND_METRIC = SeriesSpec(("country", "metric"))


def previous(x: Column, over: WindowSpec) -> Column:
    """Return the previous row's value, even if it is null."""
    return lag(x).over(over)


def previous_non_null(x: Column | str, over: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(x, ignorenulls=True).over(
        over.rowsBetween(Window.unboundedPreceding, -1)
    )


def pct_change(x: Column, over: WindowSpec) -> Column:
    """Return the relative change from the previous value, or null if that is null or zero."""
    return try_divide(x, previous(x, over)) - 1


def padded_growth(x: Column, over: WindowSpec) -> Column:
    """Return the relative change from the previous row after forward-filling nulls."""
    previous_value = previous_non_null(x, over)
    return try_divide(coalesce(x, previous_value), previous_value) - 1


def rolling(
    aggregate: Callable[[Column], Column],
    x: Column,
    over: WindowSpec,
    size: int,
    *,
    lagged: bool = False,
    min_values: int | None = None,
) -> Column:
    """Aggregate the last ``size`` rows, ending at the previous row if ``lagged``.

    Returns null if the frame has fewer than ``min_values`` (default: ``size``) non-null values.
    """
    frame_end = -1 if lagged else 0
    frame = over.rowsBetween(frame_end - size + 1, frame_end)
    return when(count(x).over(frame) >= (min_values or size), aggregate(x).over(frame))


def shock_limit(
    x: Column,
    over: WindowSpec,
    size: int = 5,
    *,
    lagged: bool = True,
    min_values: int | None = None,
) -> Column:
    """Return the shock threshold: the rolling mean plus two sample standard deviations.

    Lagged by default because a value cannot exceed the threshold of a five-row frame that includes
    it: the maximum z-score in a sample of five is 1.79.
    """
    mean = rolling(avg, x, over, size, lagged=lagged, min_values=min_values)
    stddev = rolling(stddev_samp, x, over, size, lagged=lagged, min_values=min_values)
    return mean + 2 * stddev


def shock_flag(x: Column, limit: Column) -> Column:
    """Return 1 if ``x`` exceeds ``limit`` beyond the tolerance; 0 if not or if either is null."""
    return flag(x - limit > _SHOCK_MARGIN)
