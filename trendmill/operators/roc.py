"""ROC curves and ROC-AUC for a ``probability`` score against a binary ``target``.

ROC-AUC is the fraction of up/down pairs that are ranked correctly, with ties counting as half. It
is computed from cumulative class counts per distinct probability, so pairs are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from trendmill.functions.numeric import double_array, flag
from trendmill.functions.series import Series
from trendmill.operators.slices import SLICE, across_slices, with_slices
from trendmill.runtime import checkpoint


def exact_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``up_rows``, ``down_rows`` and the exact ``roc_auc`` for groups of any size.

    Pairs are counted within each slice of a group's probabilities and then across slices.
    ``roc_auc`` is null for groups with only one class.
    """
    ascending = Series(tuple(by), "probability")
    score_counts = with_slices(_tally(scored, by), ascending)
    slice_counts = _merge_score_ranges(score_counts, ascending.within(SLICE))
    return _select_auc(_merge_score_ranges(slice_counts, across_slices(ascending)), by)


def small_group_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the same result as :func:`exact_auc` with fewer shuffles.

    Each group must fit in a single task, as one symbol's daily rows do.
    """
    return _select_auc(
        _merge_score_ranges(_tally(scored, by), Series(tuple(by), "probability")), by
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC to within ``error`` in a single pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles of its probabilities. This shifts its CDF
    by at most half the quantile spacing plus the sketch's rank error, or 0.35 * ``error`` in total,
    no matter how tightly the probabilities cluster. Fixed-width bins give no such bound.
    """
    n_quantiles = round(2 / error)
    quantile_levels = double_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    class_sketches = scored.groupBy(*by, "target").agg(
        count("*").alias("n_rows"),
        percentile_approx("probability", quantile_levels, 5 * n_quantiles).alias(
            "quantiles"
        ),
    )
    class_sizes = {
        name: F.sum(col("n_rows") * flag(col("target") == label)).over(
            Window.partitionBy(*by)
        )
        for label, name in ((1, "up_rows"), (0, "down_rows"))
    }
    quantile_rows = class_sketches.withColumns(class_sizes).withColumn(
        "probability", explode("quantiles")
    )
    totals = _merge_score_ranges(
        _tally(quantile_rows, [*by, *class_sizes]),
        Series((*by, *class_sizes), "probability"),
    )
    return totals.select(*by, *class_sizes, _auc_from_wins())


def roc_points(
    scored: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve: the origin, then one point per distinct probability, descending.

    ``drop_intermediate`` omits interior points whose incoming and outgoing steps are equal.
    """
    descending = Series(tuple(by), "negated")
    score_counts = _tally(scored, by).select(
        *by, "probability", "ups", "downs", (-col("probability")).alias("negated")
    )
    score_counts = checkpoint(with_slices(score_counts, descending))
    within_slice = descending.within(SLICE)
    cross_slice = across_slices(descending)
    step = struct("downs", "ups")
    slice_counts = score_counts.groupBy(*within_slice.keys).agg(
        F.sum("downs").alias("downs"),
        F.sum("ups").alias("ups"),
        struct(*[min_by(n, "negated").alias(n) for n in ("downs", "ups")]).alias(
            "first_step"
        ),
    )
    slice_offsets = slice_counts.select(
        *within_slice.keys,
        cross_slice.before(F.sum, "downs", 0).alias("fp_before"),
        cross_slice.before(F.sum, "ups", 0).alias("tp_before"),
        cross_slice.overall(F.sum, "downs").alias("all_downs"),
        cross_slice.overall(F.sum, "ups").alias("all_ups"),
        cross_slice.lead("first_step").alias("step_after"),
    )
    points = score_counts.join(slice_offsets, list(within_slice.keys)).withColumns(
        {
            "fp": col("fp_before") + within_slice.running(F.sum, "downs"),
            "tp": col("tp_before") + within_slice.running(F.sum, "ups"),
            "next_step": coalesce(within_slice.lead(step), "step_after"),
        }
    )
    is_first = (col("fp") == col("downs")) & (col("tp") == col("ups"))
    if drop_intermediate:
        points = points.filter(is_first | ~step.eqNullSafe(col("next_step")))
    point = _roc_point(col("fp"), col("tp"), col("probability"))
    origin = _roc_point(lit(0), lit(0), lit(None))
    with_origin = when(is_first, array(origin, point)).otherwise(array(point))
    return points.select(*by, "all_downs", "all_ups", inline(with_origin)).select(
        *by,
        "fp",
        "tp",
        "threshold",
        try_divide("fp", "all_downs").alias("fpr"),
        try_divide("tp", "all_ups").alias("tpr"),
    )


def _roc_point(fp: Column, tp: Column, threshold: Column) -> Column:
    return struct(fp.alias("fp"), tp.alias("tp"), threshold.alias("threshold"))


def _tally(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class per distinct probability. ``wins`` is half the number of tied pairs."""
    n_up = count_if(col("target") == 1)
    n_down = count_if(col("target") == 0)
    return scored.groupBy(*by, "probability").agg(
        n_up.alias("ups"), n_down.alias("downs"), (n_up * 0.5 * n_down).alias("wins")
    )


def _merge_score_ranges(range_counts: DataFrame, ascending: Series) -> DataFrame:
    """Merge consecutive score ranges. Each up row outranks all down rows in lower ranges."""
    n_down_below = ascending.before(F.sum, "downs", 0).cast("double")
    return (
        range_counts.withColumn("wins", col("wins") + col("ups") * n_down_below)
        .groupBy(*ascending.keys)
        .agg(*[F.sum(name).alias(name) for name in ("ups", "downs", "wins")])
    )


def _select_auc(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    class_sizes = [col("ups").alias("up_rows"), col("downs").alias("down_rows")]
    return totals.select(*by, *class_sizes, _auc_from_wins())


def _auc_from_wins() -> Column:
    return try_divide("wins", col("ups").cast("double") * col("downs")).alias("roc_auc")
