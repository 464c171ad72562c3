"""Helpers for building small test corpora and checking results."""

import random

import duckdb
from pyspark.sql.functions import lit

from trendmill.runtime import create_small_dataframe

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "words size row seed kind score ids turns features _0 a.b".split()


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with extra columns that must not affect any operator.

    IDs default to consecutive integers starting at 0.
    """
    records = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(
        create_small_dataframe(spark, records, "doc_id bigint, text string")
    )


def with_conflicting_columns(rows):
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(rows, key="doc_id"):
    collected = rows.collect()
    rows_by_id = {row[key]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def random_words(seed, count, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def query_duckdb(query, data_dir, table="documents"):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(query)
        return result.columns, sorted(result.fetchall())


def assert_matches_sql(result_df, query, data_dir, table="documents"):
    columns, expected = query_duckdb(query, data_dir, table)
    assert sorted(map(tuple, result_df.select(columns).collect())) == expected


def assert_no_python_udfs(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
