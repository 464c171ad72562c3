"""Convert returns to labels and probabilities to predictions. All thresholds are exclusive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from trendmill.functions.numeric import flag, relative_change
from trendmill.functions.series import Series
from trendmill.settings import PREDICTION_CUTOFF, ENTRY_CUTOFF, UP_THRESHOLD


def up_move_label(ret: Column, threshold: float | Column = UP_THRESHOLD) -> Column:
    """Return 1 if ``ret`` exceeds the threshold, or 0 if it does not or is null."""
    return flag(ret > threshold)


def future_up_move_label(
    series: Series, horizon: int = 1, threshold: float = UP_THRESHOLD
) -> Column:
    """Return the label of the bar ``horizon`` rows ahead, or null if the series ends before it."""
    future_ret = relative_change(
        series.lead("close", horizon), series.lead("close", horizon - 1)
    )
    return when(
        series.lead(series.order, horizon).isNotNull(),
        up_move_label(future_ret, threshold),
    )


def predicted_class(cutoff: float = PREDICTION_CUTOFF) -> Column:
    """Return the predicted class: 1 if ``probability`` exceeds the cutoff, otherwise 0."""
    return flag(col("probability") > cutoff)


def direction(cutoff: float = PREDICTION_CUTOFF) -> Column:
    """Return the predicted direction, UP or DOWN, or null if ``probability`` is null."""
    is_predicted_up = col("probability") > cutoff
    return when(is_predicted_up, "UP").when(~is_predicted_up, "DOWN")


def entry_signal(cutoff: float | Column = ENTRY_CUTOFF) -> Column:
    """Return 1 (go long on the next bar) if ``probability`` exceeds the cutoff, otherwise 0."""
    return flag(col("probability") > cutoff)
