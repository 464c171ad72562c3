"""Test helpers for building small tables and comparing results."""

from contextlib import contextmanager
from datetime import date, timedelta

import duckdb
import numpy as np
import pyarrow as pa

from trendmill.runtime import create_small_dataframe
from trendmill.sources.tables import OHLCV_FIELDS, SCHEMAS

BAR_SCHEMA = f"symbol string, date date, {OHLCV_FIELDS}"


def day(number):
    return date(2020, 1, 1) + timedelta(days=int(number))


def make_bar_records(closes, symbol="A", volumes=None):
    """Build daily bar records on consecutive days from the given closes."""
    volumes = volumes or [1000 + 37 * (i % 11) for i in range(len(closes))]
    return [
        (
            symbol,
            day(i),
            100.0,
            (close or 100.0) + 1,
            (close or 100.0) - 1,
            close,
            volume,
        )
        for i, (close, volume) in enumerate(zip(closes, volumes, strict=True))
    ]


def make_bars_df(spark, closes, **kwargs):
    return create_small_dataframe(spark, make_bar_records(closes, **kwargs), BAR_SCHEMA)


def random_walk(length, seed=1):
    steps = np.random.default_rng(seed).normal(0, 0.015, length)
    return np.round(100 * np.exp(steps.cumsum()), 2).tolist()


def column(rows, name, order_by="date"):
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row[order_by])]


@contextmanager
def session_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def as_pandas(rows):
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert two Spark or Arrow tables match in names, types, nulls and values, in any row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_nested(field.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
        elif pa.types.is_floating(field.type):
            assert actual_col.type == expected_col.type, field.name
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def pairwise_auc(targets, probabilities):
    """Compute ROC-AUC by brute force, comparing every positive row with every negative row."""
    targets = np.asarray(targets)
    probabilities = np.asarray(probabilities)
    positives = probabilities[targets == 1]
    negatives = probabilities[targets == 0]
    if not len(positives) or not len(negatives):
        return None
    u_statistic = sum(
        (p > negatives).sum() + (p == negatives).sum() / 2 for p in positives
    )
    return u_statistic / (len(positives) * len(negatives))
