"""Tests that aggregations over many features still use whole-stage code generation."""

import re

import pytest

from trendmill.operators.statistics import feature_moments, label_correlations


@pytest.mark.parametrize("summarise", [feature_moments, label_correlations])
def test_wide_aggregations_use_whole_stage_codegen(spark, capsys, summarise):
    feature_names = [f"x{n}" for n in range(27)]
    columns = [f"double(id * {n}) {name}" for n, name in enumerate(feature_names)]
    summary_df = summarise(
        spark.range(5).selectExpr(*columns, "int(id % 2) target"), feature_names
    )
    rows = summary_df.collect()
    assert [(row.feature, row.n_rows) for row in rows] == [
        (name, 5) for name in feature_names
    ]
    assert [row.mean for row in rows] == [2 * n for n in range(27)]
    assert [row.variance for row in rows] == pytest.approx(
        [2 * n * n for n in range(27)]
    )
    summary_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        0
        < final_plan.count("HashAggregate")
        == len(re.findall(r"\*\(\d+\) HashAggregate", final_plan))
    )
