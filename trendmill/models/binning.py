"""Feature binning and block packing, using the same bin edges and subsamples as MLlib."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, rand

from trendmill.kernels.boosting import MAX_BINS
from trendmill.kernels.residuals import PACKED_SCHEMA, pack_rows, unpack
from trendmill.kernels.workers import with_settled_heap
from trendmill.runtime import checkpoint

# MLlib computes its bin edges from a sample of about this many rows.
_BIN_SAMPLE_ROWS = 10_000
_MAX_PARTITIONS_PER_TASK = 8


def sample_for_binning(df: DataFrame, n_rows: int, seed: int) -> pa.Table:
    """Collect the rows MLlib would sample for bin edges, given the partitioning and row order."""
    fraction = _bin_sample_fraction(n_rows)
    return (_sample(df, fraction, seed) if fraction < 1 else df).toArrow()


def lookup_sampled_rows(df: DataFrame, places: pa.Table) -> pa.Table:
    """Return one row of ``df`` for each sampled row hash in the ``place`` column."""
    hashes_df = broadcast(df.sparkSession.createDataFrame(places))
    matched = (
        df.join(hashes_df, "place", "left_semi").dropDuplicates(["place"]).toArrow()
    )
    return matched.take(pc.index_in(places["place"], matched["place"])).drop_columns(
        "place"
    )


def compute_bin_edges(sample: pa.Table, n_rows: int) -> list[np.ndarray]:
    """Compute MLlib's candidate split thresholds for each sample column except ``label``."""
    expected_size = _bin_sample_fraction(n_rows) * n_rows
    return [
        _edges(column.to_numpy(), expected_size)
        for column in sample.drop_columns("label").columns
    ]


def build_sample_block(sample: pa.Table, edges: Sequence[np.ndarray]) -> dict:
    """Bin the sample into a single block, using the same edges as the full dataset."""
    *feature_values, labels = (column.to_numpy() for column in sample.columns)
    bins = np.uint8(
        [
            thresholds.searchsorted(x)
            for thresholds, x in zip(edges, feature_values, strict=True)
        ]
    )
    return unpack([bins.tobytes(), np.int8(2 * (labels == 1) - 1).tobytes(), b""])


def build_binned_blocks(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    seed: int,
    draws: Sequence[tuple[float, int]],
) -> DataFrame:
    """Bin and pack all rows, with a subsample mask for each (fraction, tree index) in ``draws``.

    Non-finite features and a ``label`` other than 0 or 1 are rejected.
    """
    mask_exprs = ", ".join(
        f"rand({seed + tree_idx + 1}) < {float(fraction)}D"
        for fraction, tree_idx in draws
    )
    # One array column transfers to Python faster than the equivalent scalar columns.
    arrays_df = df.select(
        array(*df.columns).alias("values"),
        expr(f"array({mask_exprs})").cast("array<boolean>").alias("draws"),
    )
    return arrays_df.mapInArrow(
        lambda batches: pack_rows(edges, with_settled_heap(batches)), PACKED_SCHEMA
    )


def repartition_blocks(packed: DataFrame, n_partitions: int) -> DataFrame:
    """Rebalance blocks into at most ``n_partitions``, in an order that survives executor loss."""
    n_tasks = _target_task_count(
        packed.sparkSession.sparkContext.defaultParallelism, n_partitions
    )
    shuffled_df = checkpoint(packed.withColumn("_lot", rand(0))).repartitionByRange(
        n_tasks, "_lot"
    )
    return checkpoint(shuffled_df.sortWithinPartitions("_lot").drop("_lot"))


def to_unbatched_rdd(rdd: RDD) -> RDD:
    """Pickle records individually, since ``zip`` would reserialize batched ones through Python."""
    return rdd._reserialize(CPickleSerializer())


def coalesce_blocks(blocks: RDD) -> RDD:
    """Coalesce blocks to one partition per core, or a few per core if they would be too large.

    Cached blocks stay on the executor that computed them, so this also balances the executors.
    """
    n_partitions = blocks.getNumPartitions()
    n_tasks = _target_task_count(blocks.context.defaultParallelism, n_partitions)
    return blocks.coalesce(n_tasks) if n_tasks < n_partitions else blocks


def _target_task_count(n_cores: int, n_partitions: int) -> int:
    return min(
        n_cores * math.ceil(n_partitions / (n_cores * _MAX_PARTITIONS_PER_TASK)),
        n_partitions,
    )


def _bin_sample_fraction(n_rows: int) -> float:
    return min(_BIN_SAMPLE_ROWS / n_rows, 1.0)


def _sample(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. Uses the JVM because Python's samplers pick different rows."""
    spark = df.sparkSession
    sampler_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, share, sampler_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints for equal-frequency bins. As in MLlib, a short sample is zero-padded."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        idx = values.searchsorted(0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    target_count = stride = expected_size / MAX_BINS
    edge_indices = []
    for idx, (cum_count, next_cum_count) in enumerate(
        pairwise(counts.cumsum().tolist())
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edge_indices.append(idx)
            target_count += stride
    return midpoints[edge_indices]
