"""Tests that query plans push down filters and avoid unnecessary row expansion."""

from pyspark.sql.functions import col

from trendmill.operators.statistics import label_correlations
from trendmill.plans.indicators import macd_lines
from trendmill.sources.tables import read_table


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def test_symbol_filter_is_pushed_down_without_changing_results(spark, data_dir, capsys):
    symbol = read_table(spark, data_dir, "daily_bars").first().symbol
    filtered_df = macd_lines(spark, data_dir, [symbol])
    assert f"EqualTo(symbol,{symbol})" in get_query_plan(filtered_df, capsys)
    expected = macd_lines(spark, data_dir).filter(col("symbol") == symbol).collect()
    assert expected and sorted(filtered_df.collect()) == sorted(expected)


def test_feature_statistics_do_not_expand_rows_per_feature(spark, capsys):
    df = spark.range(4).selectExpr(
        "double(id % 2) AS same", "1D AS flat", "int(id % 2) target"
    )
    correlations_df = label_correlations(df, ["same", "flat"])
    assert "Expand" not in get_query_plan(correlations_df, capsys)
    same_stats, flat_stats = correlations_df.collect()
    assert flat_stats == ("flat", 4, 1.0, 0.0, None)
    assert [round(value, 9) for value in same_stats[1:]] == [4, 0.5, 0.25, 1.0]
    assert label_correlations(df.filter("same > 1"), ["same"]).isEmpty()
