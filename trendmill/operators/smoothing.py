"""Exponential moving averages (EMA) and MACD.

These are recurrences over the full history, so window functions cannot express them. They reuse the
shuffle and sort of any windows with the same partitioning and ordering. Only the input columns are
sent to Python, in Arrow batches, so a series is never loaded into memory in full.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendmill.functions.series import DAILY, Series
from trendmill.kernels.arrays import scan_series, vector
from trendmill.kernels.smoothing import (
    BlockSummary,
    MacdSpans,
    MacdState,
    advance_average,
    advance_macd,
    summarize_block,
    advance_state,
)
from trendmill.kernels.trailing import TrailingWindows
from trendmill.kernels.workers import with_settled_heap
from trendmill.operators.blocks import BLOCK_COLUMN, SeriesBlocks

MACD_COLUMNS = ("macd_line", "macd_signal", "macd_hist", "macd_diff")

_BLOCK_SUMMARY_FIELDS = (
    "leading_gap bigint, trailing_gap bigint, first_price double,"
    " fresh_end array<double>, memory array<array<double>>"
)
_INITIAL_STATE_FIELD = (
    "_entry struct<fast double, slow double, signal double, idle bigint>"
)


def with_exponential_averages(
    bars: DataFrame,
    spans: Sequence[int] = (12, 26),
    column: str = "close",
    series: Series = DAILY,
) -> DataFrame:
    """Add an ``ema<span>`` column for each span. Each series must fit in a single task."""
    for span in spans:
        bars = _apply_recurrence(
            bars, series, column, partial(advance_average, span=span), [f"ema{span}"]
        )
    return bars


def with_macd(
    bars: DataFrame,
    spans: MacdSpans = MacdSpans(),
    series: Series = DAILY,
    initial_state_cols: Sequence[str] = (),
    windows: Mapping[tuple[str, str, int], str] | None = None,
) -> DataFrame:
    """Add the MACD line, signal line and histogram. Each series must fit in a single task.

    The feature set exposes the histogram as both ``macd_hist`` and ``macd_diff``. To resume an
    earlier series, pass the columns holding its :class:`MacdState` as ``initial_state_cols``. The
    ``windows`` of a ``ScannedLookback`` are computed in the same pass.
    """
    step_fn = partial(advance_macd, spans=spans)
    rows = _apply_recurrence(
        bars,
        series,
        "close",
        step_fn,
        ["macd_line", "macd_signal"],
        initial_state_cols,
        windows,
    )
    histogram = col("macd_line") - col("macd_signal")
    return rows.withColumns({"macd_hist": histogram, "macd_diff": histogram})


def with_blockwise_macd(
    rows: DataFrame, blocks: SeriesBlocks, spans: MacdSpans = MacdSpans()
) -> DataFrame:
    """Apply :func:`with_macd` to series of any length. ``rows`` must be the bars from ``blocks``.

    Each block is processed independently, starting from the exact EMA state at the end of all
    preceding blocks. No history is truncated.
    """
    # A hash join preserves the existing partitioning and sort order of the rows.
    initial_states = _compute_initial_states(blocks, spans).hint("shuffle_hash")
    rows_with_state = rows.join(initial_states, list(blocks.series.keys), "left")
    initial_state_cols = [f"_entry.{field}" for field in MacdState._fields]
    return with_macd(rows_with_state, spans, blocks.series, initial_state_cols).drop(
        "_entry"
    )


def _apply_recurrence(
    rows: DataFrame,
    series: Series,
    column: str,
    step_fn: Callable,
    output_cols: Sequence[str],
    initial_state_cols: Sequence[str] = (),
    windows: Mapping[tuple[str, str, int], str] | None = None,
) -> DataFrame:
    """Evaluate a recurrence over each series and add ``output_cols``. See :func:`scan_series`."""
    inputs, window_specs = [col(column).cast("double"), "_row", *initial_state_cols], []
    if windows:
        source_cols = sorted({source for _, source, _ in windows})
        window_specs = [
            (kind, source_cols.index(source), lookback)
            for kind, source, lookback in windows
        ]
        inputs.append(array(*[col(source).cast("double") for source in source_cols]))
        output_cols = [*output_cols, *windows.values()]

    @arrow_udf(", ".join(f"{name} double" for name in output_cols))
    def recurrence_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        window_fn = TrailingWindows(window_specs).advance if window_specs else None
        return scan_series(with_settled_heap(batches), step_fn, output_cols, window_fn)

    # Each result depends on preceding rows, so the optimizer must not push filters below the UDF.
    results = recurrence_udf.asNondeterministic()(*inputs)
    return (
        rows.withColumn("_row", row_number().over(series.window))
        .sortWithinPartitions(*series.row_key)
        .withColumn("_results", results)
        .select("*", "_results.*")
        .drop("_row", "_results")
    )


def _compute_initial_states(blocks: SeriesBlocks, spans: MacdSpans) -> DataFrame:
    """Compute the initial MACD state of each block after the first.

    Blocks are summarized in parallel, then the summaries are accumulated in block order.
    """
    keys = list(blocks.series.keys)
    order_col = blocks.series.order
    preceding_rows = blocks.preceding_rows().select(*keys, order_col, "close")
    key_fields = preceding_rows.select(*keys).schema.fields
    summary_schema = StructType(
        key_fields + StructType.fromDDL(_BLOCK_SUMMARY_FIELDS).fields
    )
    state_schema = StructType(
        key_fields + StructType.fromDDL(_INITIAL_STATE_FIELD).fields
    )
    summary_arrow_schema = to_arrow_schema(summary_schema)
    state_arrow_schema = to_arrow_schema(state_schema)

    def compute_summary(block: pa.Table) -> pa.Table:
        summary = summarize_block(vector(block.sort_by(order_col), "close"), spans)
        key = block.select(keys).slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([key | summary._asdict()], summary_arrow_schema)

    def accumulate_states(block_summaries: pa.Table) -> pa.Table:
        state, state_rows = MacdState(), []
        for row in block_summaries.sort_by(BLOCK_COLUMN).to_pylist():
            summary = BlockSummary(*(row[field] for field in BlockSummary._fields))
            state = advance_state(state, summary, spans)
            state_rows.append(row | {"_entry": state._asdict()})
        return pa.Table.from_pylist(state_rows, state_arrow_schema)

    summaries = preceding_rows.groupBy(*keys).applyInArrow(
        compute_summary, summary_schema
    )
    return summaries.groupBy(*blocks.whole.keys).applyInArrow(
        accumulate_states, state_schema
    )
