"""Tests that worker garbage collection stays cheap, since a fit runs thousands of short tasks."""

import gc

import numpy as np

from trendmill.folders import get_shared_folder
from trendmill.kernels.boosting import Boosting
from trendmill.kernels.residuals import unpack
from trendmill.models.boosting import fit_boosted_trees


def test_worker_gc_skips_loaded_modules(spark):
    get_shared_folder(spark)
    gc_object_count = spark.sparkContext.accumulator(0)

    def record_gc_object_count(block):
        gc_object_count.add(len(gc.get_objects()))
        return block

    block = unpack([bytes([0, 1]), np.int8([-1, 1]).tobytes(), b""])
    blocks_rdd = spark.sparkContext.parallelize([block], 1).map(record_gc_object_count)
    stump_params = Boosting(max_depth=1, n_estimators=1)
    [[tree]] = fit_boosted_trees(
        spark, blocks_rdd, [np.array([0.5])], [(stump_params, [0])]
    )
    assert tree.values.tolist() == [0, -1, 1]
    assert 0 < gc_object_count.value < 25_000
