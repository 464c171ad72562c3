"""Tests for the Jaccard join against a brute-force reference, and for its graph and join helpers."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    make_documents_df,
    random_words,
)
from tests.support import session_setting
from trendmill.llm import jobs, jobs_sql
from trendmill.llm.components import connected_components
from trendmill.llm.jaccard import JaccardJoin, drop_near_duplicates
from trendmill.llm.spread import hash_sample, salted_join
from trendmill.runtime import create_small_dataframe

pytestmark = pytest.mark.usefixtures("merged_partitions")


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            "xyz", k=rng.randint(0, 2)
        )
    return words


def make_near_duplicate_texts():
    """Build a large near-duplicate cluster around the threshold, edit chains and edge cases."""
    rng = random.Random(1)
    passage = random_words(0, 60)
    long_passage = random_words(1, 30_000)
    texts = [apply_random_edits(passage, rng, rng.randint(0, 3)) for _ in range(400)]
    texts += [
        passage + random_words(seed, rng.randint(0, 30)) for seed in range(10, 50)
    ]
    for seed in range(50, 56):
        texts.append(random_words(seed, 70))
        for _ in range(12):
            texts += [apply_random_edits(texts[-1], rng, 1)] * 2
    texts += [
        long_passage,
        apply_random_edits(long_passage, rng, 500),
        apply_random_edits(long_passage, rng, 1500),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\tB ",
        "É b",
        "é b",
        "a b",
        "a a a a a a a",
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "a a a a a"]
    rng.shuffle(texts)
    return texts


def small_vocabulary_texts():
    rng = random.Random(2)
    return [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("texts", "width", "percent"),
    [(make_near_duplicate_texts(), 5, 75), (small_vocabulary_texts(), 1, 70)],
)
def test_similar_pairs_and_components_match_brute_force(spark, texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected = {}
    for a, b in combinations(sorted(set(set_ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        if overlap and 100 * overlap >= percent * union:
            expected[a, b] = overlap / union
    join = JaccardJoin(make_documents_df(spark, texts), width, percent)
    assert {
        (a, b): similarity for a, b, similarity in join.links().collect()
    } == expected
    assert {row.doc_id: row.set_id for row in join.membership().collect()} == dict(
        enumerate(set_ids)
    )

    labels = reference_components(range(len(texts)), [*expected, *enumerate(set_ids)])
    assert sorted(join.components().collect()) == [
        (n, len(shingle_sets[n]), labels[n]) for n in labels
    ]


def test_large_near_duplicate_cluster_forms_one_component_without_pair_explosion(spark):
    base_words = random_words(3, 200)
    texts = [
        " ".join([*base_words[: n % 200], f"w{n % 7}", *base_words[n % 200 + 1 :]])
        for n in range(1400)
    ]
    join = JaccardJoin(make_documents_df(spark, texts))
    assert join._members.select("leader").distinct().count() <= 3
    assert join._meetings.count() < 1000
    assert join.components().select("component_id").distinct().collect() == [(0,)]


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    texts = ["same text"] * 4 + ["other", "one of two texts here too"]
    docs = make_documents_df(spark, texts, [2, 2, 1, None, 3, 3])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 1,
        3: 2,
    }


def test_job_matches_sql(spark, data_dir):
    result_df = jobs.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result_df, jobs_sql.SHINGLE_COMPONENTS, data_dir)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 900)),
        (7, 7),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    expected = {n: 0 for n in range(1, 40)} | {n: 100 for n in range(101, 900)}
    assert {
        node: row.component
        for node, row in collect_by_id(components_df, "node").items()
    } == expected


def test_salted_join_keeps_all_matches_and_spreads_hot_key_across_partitions(spark):
    left = spark.range(3000).select(greatest("id", lit(2900)).alias("key"), "id")
    right = spark.range(2600, 3100).select(
        greatest("id", lit(2900)).alias("key"), -col("id")
    )
    right = right.toDF("key", "other")
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = salted_join(left, right, ["key"])
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == joined_df.distinct().count() == 2901 * 301 + 99
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = hash_sample(df, "id", 50).collect()
    assert (
        len(sample) == 50
        and sample == hash_sample(df.repartition(3), "id", 50).collect()
    )
