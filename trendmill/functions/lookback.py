"""Lag and rolling window expressions, deduplicated across indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trendmill.functions.numeric import relative_change
from trendmill.functions.series import Series
from trendmill.kernels.trailing import SUM_CHUNK_SIZE


class Lookback:
    """Builds lag and rolling columns, then adds their underlying windows to a DataFrame.

    Spark evaluates a window expression once per occurrence. This class computes each distinct
    expression in a helper column, so formulas can reuse it at no extra cost. Windows are row-based,
    end at the current row, and yield null unless the frame is full and contains no nulls.
    """

    def __init__(self) -> None:
        self.reach = 0
        self._passes: tuple[dict[str, str], ...] = ({}, {})

    @property
    def helpers(self) -> list[str]:
        """The names of the helper columns that :meth:`add_windows` adds."""
        return [name for windows in self._passes for name in windows.values()]

    def lag(self, column: str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows earlier."""
        self.reach = max(self.reach, rows)
        return F.expr(self._lag(f"`{column}`", rows))

    def change(self, column: str, rows: int = 1) -> Column:
        """Return the relative change from the value ``rows`` rows earlier."""
        return relative_change(column, self.lag(column, rows))

    def rolling(self, aggregate: str, column: str, rows: int) -> Column:
        """Apply a SQL aggregate, such as ``min`` or ``stddev_samp``, to the last ``rows`` values."""
        self.reach = max(self.reach, rows - 1)
        frame = f"(`{column}`) OVER ({{axis}} ROWS {rows - 1} PRECEDING)"
        return col(self._helper(f"IF(count{frame} = {rows}, {aggregate}{frame}, NULL)"))

    def mean(self, column: str, rows: int) -> Column:
        """Return the rolling mean of the last ``rows`` values.

        A sliding frame recomputes the full sum for every row. Adding lagged partial sums takes a
        fifth of that work and, unlike a running total, accumulates no floating-point error from
        older rows.
        """
        self.reach = max(self.reach, rows - 1)
        lag_terms = [
            f"double({self._lag(f'`{column}`', offset)})"
            for offset in range(min(rows, SUM_CHUNK_SIZE))
        ]
        remainder = rows % SUM_CHUNK_SIZE
        chunk_sum = " + ".join(lag_terms)
        lagged_sums = [
            self._lag(chunk_sum, offset, second_pass=True)
            for offset in range(remainder, rows, SUM_CHUNK_SIZE)
        ]
        return F.expr(f"({' + '.join(lag_terms[:remainder] + lagged_sums)}) / {rows}")

    def add_windows(self, rows: DataFrame, series: Series) -> DataFrame:
        """Add a helper column for each window expression registered so far."""
        partition_keys = ", ".join(f"`{key}`" for key in series.keys)
        window_spec = f"PARTITION BY {partition_keys} ORDER BY `{series.order}`"
        for windows in filter(None, self._passes):
            aliased_exprs = [
                f"{sql.format(axis=window_spec)} AS {name}"
                for sql, name in windows.items()
            ]
            rows = rows.selectExpr("*", *aliased_exprs)
        return rows

    def _lag(self, expr: str, rows: int, second_pass: bool = False) -> str:
        return (
            self._helper(f"lag({expr}, {rows}) OVER ({{axis}})", second_pass)
            if rows
            else expr
        )

    def _helper(self, sql: str, second_pass: bool = False) -> str:
        return self._passes[second_pass].setdefault(sql, f"_past{len(self.helpers)}")


class ScannedLookback(Lookback):
    """A :class:`Lookback` whose values are computed, as doubles, by a scan over the series.

    SQL windows are evaluated row by row, so when the rows are already scanned for a recursive
    indicator, it is cheaper to compute the values in that scan. ``windows`` maps each
    ``(kind, column, offset)`` to its helper column name.
    """

    def __init__(self) -> None:
        super().__init__()
        self.windows: dict[tuple[str, str, int], str] = {}

    def lag(self, column: str, rows: int = 1) -> Column:
        """Return the value ``rows`` rows earlier."""
        return self._window("lag", column, rows)

    def rolling(self, aggregate: str, column: str, rows: int) -> Column:
        """Return the ``min``, ``max`` or ``stddev_samp`` of the last ``rows`` values."""
        return self._window(aggregate, column, rows - 1)

    def mean(self, column: str, rows: int) -> Column:
        """Return the rolling mean of the last ``rows`` values."""
        return self._window("mean", column, rows - 1)

    def _window(self, kind: str, column: str, offset: int) -> Column:
        self.reach = max(self.reach, offset)
        return col(
            self.windows.setdefault((kind, column, offset), f"_past{len(self.windows)}")
        )
