"""Feature standardization using statistics fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from trendmill.operators.statistics import feature_moments


def compute_scaling_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean, population standard deviation and ``scale`` (1 if constant)."""
    stddev = sqrt("variance")
    return feature_moments(rows, features).select(
        "feature",
        "n_rows",
        "mean",
        stddev.alias("deviation"),
        when(stddev > 0, stddev).otherwise(1.0).alias("scale"),
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores the mean and scale of each feature, in feature order.

    Uses the population standard deviation, whereas MLlib's ``StandardScaler`` uses the sample
    standard deviation. ``n_rows`` is the number of rows passed to :meth:`fit`.
    """

    statistics: dict[str, tuple[float, float]]
    n_rows: int = field(default=0, compare=False)

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler on ``rows``. Empty input yields an identity scaler."""
        records = compute_scaling_statistics(rows, features).collect()
        fitted_stats = {row.feature: (row.mean, row.scale) for row in records}
        n_rows = records[0].n_rows if records else 0
        return cls(
            {name: fitted_stats.get(name, (0.0, 1.0)) for name in features}, n_rows
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names."""
        return tuple(self.statistics)

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to the given features."""
        return Scaler({name: self.statistics[name] for name in features})

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each feature column with its z-score."""
        return rows.withColumns(dict(zip(self.features, self._scores(), strict=True)))

    def array(self) -> Column:
        """Return the z-scores as an array column."""
        return F.array(*self._scores())

    def vector(self) -> Column:
        """Return the z-scores as an MLlib vector column."""
        return array_to_vector(self.array())

    def _scores(self) -> list[Column]:
        return [
            (col(name) - mean) / scale
            for name, (mean, scale) in self.statistics.items()
        ]
