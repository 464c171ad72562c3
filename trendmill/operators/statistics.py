"""Summary statistics for feature columns, computed with map-side partial aggregation."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from trendmill.functions.numeric import clamp

# Quantile sketches have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 4_000
# Whole-stage codegen is limited to 100 aggregation buffer fields, and a feature uses up to 11.
_FEATURES_PER_AGGREGATION = 7


def unpivot_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot feature columns to long format, with ``feature`` and ``value`` columns."""
    return rows.unpivot(list(id_cols), list(features), "feature", "value")


def feature_moments(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and the population ``variance`` of each feature."""
    return _aggregate_per_feature(rows, features, _moments)


def label_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute :func:`feature_moments` and each feature's Pearson ``correlation`` with ``target``.

    The correlation is null if either column is constant.
    """

    def build_aggregates(name: str) -> list[Column]:
        stddev_product = sqrt(_variance(name)) * sqrt(_variance("target"))
        pearson = try_divide(covar_pop(name, "target"), stddev_product)
        return [*_moments(name), clamp(pearson, -1, 1).alias("correlation")]

    return _aggregate_per_feature(rows, features, build_aggregates)


def approximate_percentiles(
    rows: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact non-null count and an approximate ``value`` per group and percentile."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    sketches = (
        rows.filter(isnotnull(column))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(column, quantile_levels, _SKETCH_ACCURACY).alias(
                "values"
            ),
        )
    )
    estimates = map_from_arrays(lit(list(percentiles)), "values")
    return sketches.select(
        *by, "n_rows", explode(estimates).alias("percentile", "value")
    ).select(*by, "percentile", "n_rows", "value")


def _aggregate_per_feature(
    rows: DataFrame,
    features: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Aggregate features in wide format, then unpivot the result to one row per feature.

    Each batch of features scans its own columns, so ``rows`` is best stored in a columnar format.
    """
    feature_structs = [
        struct(lit(name).alias("feature"), *build_aggregates(name)) for name in features
    ]
    batch_results = [
        rows.agg(
            array(*feature_structs[start : start + _FEATURES_PER_AGGREGATION]).alias(
                "wide"
            )
        )
        for start in range(0, len(feature_structs), _FEATURES_PER_AGGREGATION)
    ]
    combined = reduce(lambda acc, df: acc.union(df), batch_results)
    return combined.select(inline("wide")).filter(col("n_rows") > 0)


def _moments(name: str) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        when(_is_constant(name), F.min(name)).otherwise(avg(name)).alias("mean"),
        _variance(name).alias("variance"),
    ]


def _is_constant(name: str) -> Column:
    return F.min(name) == F.max(name)


def _variance(name: str) -> Column:
    """Return the population variance, or exactly 0 for a constant column.

    Constant columns are special-cased because merging partial variances adds floating-point error.
    """
    return when(_is_constant(name), 0.0).otherwise(var_pop(name))
