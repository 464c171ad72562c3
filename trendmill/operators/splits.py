"""Chronological train, test and validation splits.

Split boundaries fall between dates and are shared by all symbols. For a single symbol this equals
splitting by row position; for multiple symbols it prevents look-ahead leakage between them. If the
rows have a ``label_date``, those whose label is not known before a boundary are purged from the
training set.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from trendmill.settings import N_FOLDS, TRAIN_FRACTION


class DateCounts(NamedTuple):
    """The total and positive-label row counts for one date."""

    date: date
    n_rows: int
    n_ups: int


@dataclass(frozen=True)
class Period:
    """Consecutive dates of a labeled table. Its size scales with the number of dates, not rows."""

    days: tuple[DateCounts, ...]

    @classmethod
    def of(cls, rows: DataFrame) -> "Period":
        """Build a period from all dates in ``rows``."""
        counts = rows.groupBy("date").agg(count("*"), count_if(col("target") == 1))
        return cls(tuple(sorted(DateCounts(*day) for day in counts.collect())))

    @property
    def first(self) -> date | None:
        """The earliest date."""
        return self.days[0].date if self.days else None

    @property
    def last(self) -> date | None:
        """The latest date."""
        return self.days[-1].date if self.days else None

    @property
    def n_rows(self) -> int:
        """The number of rows in this period."""
        return sum(day.n_rows for day in self.days)

    @property
    def n_ups(self) -> int:
        """The number of rows labeled 1 in this period."""
        return sum(day.n_ups for day in self.days)

    @property
    def has_both_classes(self) -> bool:
        """Whether this period contains both positive and negative labels."""
        return 0 < self.n_ups < self.n_rows

    def covers(self) -> Column:
        """Return a predicate that is true for rows dated within this period."""
        return col("date").between(self.first, self.last) if self.days else lit(False)

    def known_at_start(self, rows: DataFrame) -> DataFrame:
        """Purge earlier ``rows`` whose label depends on a price from this period or later."""
        if "label_date" not in rows.columns or not self.days:
            return rows
        return rows.filter(col("label_date") < self.first)

    def split(
        self, train_fraction: float = TRAIN_FRACTION
    ) -> tuple["Period", "Period"]:
        """Split into the earliest ``train_fraction`` of the dates, rounded down, and the rest."""
        split_index = int(len(self.days) * train_fraction)
        return Period(self.days[:split_index]), Period(self.days[split_index:])

    def folds(self, n_folds: int = N_FOLDS) -> list["Fold"]:
        """Return expanding-window folds with equal-length validation periods up to the last date.

        Each fold trains on all dates before its validation period. Returns an empty list unless
        there are more dates than folds.
        """
        fold_size = len(self.days) // (n_folds + 1)
        if not fold_size:
            return []
        starts = range(len(self.days) - n_folds * fold_size, len(self.days), fold_size)
        return [
            Fold(
                number,
                Period(self.days[:start]),
                Period(self.days[start : start + fold_size]),
            )
            for number, start in enumerate(starts)
        ]


class Fold(NamedTuple):
    """A single fold of walk-forward validation."""

    number: int
    train: Period
    valid: Period

    def training_rows(self, rows: DataFrame) -> DataFrame:
        """Return this fold's training rows, purged of labels that leak from validation."""
        return self.valid.known_at_start(rows.filter(self.train.covers()))


class TimeSplit:
    """A chronological split of labeled rows into a training set and a later test set.

    ``rows`` is scanned several times, so pass a materialized table rather than an expensive query.
    """

    def __init__(self, rows: DataFrame, train_fraction: float = TRAIN_FRACTION):
        self.rows = rows
        self.period = Period.of(rows)
        self.train_period, self.test_period = self.period.split(train_fraction)
        if "label_date" in rows.columns:
            self.train_period = Period.of(self.train)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.test_period.known_at_start(
            self.rows.filter(self.train_period.covers())
        )

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter(self.test_period.covers())

    def folds(self, n_folds: int = N_FOLDS) -> list[Fold]:
        """Return the folds of :attr:`train`, with purged rows excluded from training counts."""
        folds = self.train_period.folds(n_folds)
        if "label_date" not in self.rows.columns:
            return folds
        return [
            fold._replace(train=Period.of(fold.training_rows(self.train)))
            for fold in folds
        ]

    def tagged(self) -> DataFrame:
        """Return all training and test rows, with a ``split`` column identifying the set."""
        split_name = when(self.train_period.covers(), "train").otherwise("test")
        rows = (
            self.train.union(self.test)
            if "label_date" in self.rows.columns
            else self.rows
        )
        return rows.withColumn("split", split_name)

    def summary(self) -> DataFrame:
        """Return the date range, size and class balance of each non-empty split."""
        symbol_stats = (
            self.tagged()
            .groupBy("split", "symbol")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count("*").alias("n_rows"),
                F.sum("target").alias("up_rows"),
            )
        )
        n_dates = when(col("split") == "train", len(self.train_period.days))
        return symbol_stats.groupBy("split").agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            n_dates.otherwise(len(self.test_period.days))
            .cast("bigint")
            .alias("n_dates"),
            count("*").alias("n_symbols"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("up_rows").alias("up_rows"),
        )
