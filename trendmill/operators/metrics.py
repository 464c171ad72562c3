"""Count-based classification metrics.

Inputs have a binary ``target`` column and, where needed, a ``probability`` column. ``by`` lists the
grouping columns, such as model or month. If it is empty, metrics are computed over all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)

from trendmill.functions.entropy import entropy, split_entropy, information_gain
from trendmill.functions.labels import predicted_class
from trendmill.functions.numeric import divide_or_zero
from trendmill.operators.joins import join_group_values
from trendmill.settings import PREDICTION_CUTOFF, CLASS_NAMES, HISTOGRAM_BINS

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
RATE_METRICS = ("accuracy", "precision", "recall", "specificity")


def class_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and percentage of each class."""
    n_rows = count("*")
    n_up = count_if(col("target") == 1)
    return rows.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_up.alias("up_rows"),
        (n_rows - n_up).alias("down_rows"),
        (try_divide(n_up, n_rows) * 100).alias("up_pct"),
        (try_divide(n_rows - n_up, n_rows) * 100).alias("down_pct"),
    )


def label_entropy(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the label entropy, from 0 for a single class to 1 for balanced classes."""
    entropy_col = entropy(col("up_rows"), col("down_rows"))
    return class_counts(rows, by).select(
        *by, "n_rows", "up_rows", entropy_col.alias("entropy")
    )


def split_information_gain(
    rows: DataFrame, label_col: str, split_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the label's ``entropy``, its ``child_entropy`` given ``split_col``, and the ``gain``.

    Both columns may have any number of classes. Null is treated as a separate class.
    """
    joint_counts = rows.groupBy(*by, label_col, split_col).count()
    n = col("count")

    def count_over(*columns: str) -> Column:
        return F.sum(n).over(Window.partitionBy(*by, *columns))

    log_terms = {
        "entropy": log2(count_over() / count_over(label_col)),
        "child_entropy": log2(count_over(split_col) / n),
    }
    weighted_means = [
        (F.sum(n * col(name)) / F.sum(n)).alias(name) for name in log_terms
    ]
    gain = greatest(col("entropy") - col("child_entropy"), lit(0.0))
    return (
        joint_counts.withColumns(log_terms)
        .groupBy(*by)
        .agg(*weighted_means)
        .withColumn("gain", gain)
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float = PREDICTION_CUTOFF
) -> DataFrame:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts, with 0 for empty cells."""
    cell_index = col("target") * 2 + predicted_class(cutoff)
    return scored.groupBy(*by).agg(
        *[
            count_if(cell_index == i).alias(name)
            for i, name in enumerate(CONFUSION_CELLS)
        ]
    )


def with_classification_metrics(matrix: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and specificity to confusion matrices; 0 where undefined."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    return matrix.withColumns(
        {
            "accuracy": divide_or_zero(tn + tp, tn + fp + fn + tp),
            "precision": divide_or_zero(tp, tp + fp),
            "recall": divide_or_zero(tp, tp + fn),
            "specificity": divide_or_zero(tn, tn + fp),
        }
    )


def classification_report(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per confusion matrix: each class, accuracy, macro avg and weighted avg."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    down_metrics = _precision_recall_f1(tn, fn, fp)
    up_metrics = _precision_recall_f1(tp, fp, fn)
    n_down, n_up = tn + fp, tp + fn
    total = n_down + n_up
    metric_pairs = list(zip(down_metrics, up_metrics, strict=True))
    report_rows = [
        (CLASS_NAMES[0], down_metrics, n_down),
        (CLASS_NAMES[1], up_metrics, n_up),
        ("accuracy", [lit(None), lit(None), divide_or_zero(tn + tp, total)], total),
        ("macro avg", [(d + u) / 2 for d, u in metric_pairs], total),
        (
            "weighted avg",
            [divide_or_zero(d * n_down + u * n_up, total) for d, u in metric_pairs],
            total,
        ),
    ]
    cells = [
        cell
        for label, metrics, support in report_rows
        for cell in (lit(label), *metrics, support)
    ]
    report = stack(lit(len(report_rows)), *cells)
    return matrix.select(
        *by, report.alias("label", "precision", "recall", "f1", "support")
    )


def prediction_information_gain(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the information gain of the UP/DOWN prediction from confusion matrices."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    n_up, n_down = tp + fn, tn + fp
    return matrix.select(
        *by,
        (n_up + n_down).alias("n_rows"),
        (tp + fp).alias("called_up_rows"),
        entropy(n_up, n_down).alias("parent_entropy"),
        split_entropy(n_up, n_down, tp, fp).alias("child_entropy"),
        information_gain(n_up, n_down, tp, fp).alias("gain"),
    )


def score_histogram(
    scored: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a density histogram of ``probability`` for each actual class.

    Each class is binned over its own range. Empty bins are included.
    """
    group_cols = [*by, "target"]
    rows = scored.select(*group_cols, "probability")
    min_score = F.min("probability")
    max_score = F.max("probability")
    padding = when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = rows.groupBy(*group_cols).agg(
        (min_score - padding).alias("lo"), (max_score + padding).alias("hi")
    )
    lo = col("lo")
    score_range = col("hi") - col("lo")
    bin_index = floor((col("probability") - lo) / score_range * bins).cast("int")
    histograms = (
        join_group_values(rows, ranges, group_cols)
        .groupBy(*group_cols, "lo", "hi", least(bin_index, lit(bins - 1)).alias("bin"))
        .count()
        .groupBy(*group_cols, "lo", "hi")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("filled"),
            F.sum("count").alias("total"),
        )
    )
    bin_width = score_range / bins
    bin_low = lo + col("bin") * bin_width
    n_rows = coalesce(try_element_at("filled", col("bin")), lit(0))
    return histograms.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *group_cols,
        "bin",
        bin_low.alias("bin_low"),
        (bin_low + bin_width).alias("bin_high"),
        n_rows.alias("n_rows"),
        try_divide(n_rows, bin_width * col("total")).alias("density"),
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 score for one class."""
    return [
        divide_or_zero(tp, tp + fp),
        divide_or_zero(tp, tp + fn),
        divide_or_zero(tp * 2, tp * 2 + fp + fn),
    ]
