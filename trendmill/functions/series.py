"""Time series window specifications and the expressions evaluated over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from trendmill.functions.numeric import relative_change

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Series:
    """A time series partitioned by ``keys`` and sorted by ``order``, which is unique per partition.

    Offsets and window lengths are row-based, so calendar gaps have no effect.
    """

    keys: tuple[str, ...]
    order: str

    @property
    def window(self) -> WindowSpec:
        """The window specification for the series, ordered oldest first."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.order)

    def within(self, *columns: str) -> "Series":
        """Return a copy with ``columns`` appended to the partition keys."""
        return Series((*self.keys, *columns), self.order)

    def lag(self, value: Column | str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows earlier."""
        return F.lag(value, rows).over(self.window)

    def lead(self, value: Column | str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows later."""
        return F.lead(value, rows).over(self.window)

    def change(self, value: Column | str, rows: int = 1) -> Column:
        """Return the relative change from the value ``rows`` rows earlier."""
        return relative_change(value, self.lag(value, rows))

    def running(self, aggregate: Aggregate, value: Column | str) -> Column:
        """Return the cumulative aggregate up to and including the current row."""
        frame = self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return aggregate(value).over(frame)

    def before(
        self, aggregate: Aggregate, value: Column | str, default: float
    ) -> Column:
        """Aggregate all preceding rows, using ``default`` for a null result (e.g. the first row)."""
        frame = self.window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(aggregate(value).over(frame), lit(default))

    def overall(self, aggregate: Aggregate, value: Column | str) -> Column:
        """Return the aggregate over the entire series."""
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return aggregate(value).over(frame)

    def is_newest(self) -> Column:
        """Return whether the current row is the latest in its series."""
        return self.lead(self.order).isNull()


# A daily series has at most one row per calendar day, so it always fits in a single task.
DAILY = Series(("symbol",), "date")

# An intraday series has no such bound; see ``trendmill.operators.blocks``.
INTRADAY = Series(("symbol",), "ts")
