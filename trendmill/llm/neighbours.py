"""Approximate nearest-neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, and added to those pivots'
inverted files along with their positions (Amato and Savino, 2008). A query reads the inverted files
of its own nearest pivots, ranks vectors by Spearman's footrule distance between the two
permutations, and reranks the top candidates by exact score. The index is sharded by id, so
duplicate vectors are distributed evenly, and queries run against the shards in blocks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from trendmill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from trendmill.llm.spread import hash_sample
from trendmill.runtime import materialize

# Number of sampled vectors used as queries when calibrating the rerank fraction.
_CALIBRATION_QUERIES = 200
_VECTORS_PER_SLICE = 2048


@dataclass(frozen=True)
class IndexConfig:
    """Index size settings and the target recall@k, where k is ``neighbours``.

    The pivots and the fraction of each shard to rerank are fitted on ``sample_rows`` vectors.
    """

    pivots: int = 1024
    depth: int = 96
    neighbours: int = 20
    target_recall: float = 0.97
    sample_rows: int = 8192
    shard_rows: int = 8192
    block_rows: int = 2048


class PermutationIndex:
    """An index over the valid rows of ``embeddings``, materialized to shared storage.

    Only ``vec_id`` and ``embedding`` are read. Rows are excluded from both indexing and querying if
    the id is null or the vector is null, zero, or has a null or non-finite component. Duplicate ids
    are deduplicated by keeping the maximum vector. Shorter vectors are zero-padded.
    """

    def __init__(self, embeddings: DataFrame, design: IndexConfig = IndexConfig()):
        if not 0 < design.depth < design.pivots:
            raise ValueError(
                "depth must be positive and less than the number of pivots."
            )
        self.design = design
        valid_df = materialize(_get_valid_embeddings(embeddings))
        n_rows, width = valid_df.agg(count("*"), F.max(size("embedding"))).first()
        sample = hash_sample(valid_df, "vec_id", design.sample_rows).toArrow()
        sample = _to_matrix(sample["embedding"].combine_chunks(), width or 1)
        self.pivots = _select_pivots(sample, design.pivots)
        self.rerank_share = _calibrate_rerank_fraction(sample, self.pivots, design)
        self._shards = max(1, math.ceil(n_rows / design.shard_rows))
        self.vectors = valid_df.withColumn("shard", _hash_partition_id(self._shards))
        postings = self._with_order(self.vectors).select(
            "shard", "vec_id", posexplode("order").alias("position", "pivot")
        )
        posting_list = collect_list(
            struct("vec_id", col("position").cast("short"))
        ).alias("posted")
        self.inverted_files = materialize(
            postings.groupBy("shard", "pivot").agg(posting_list)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the inner product of the original vectors in double precision. Ties go to the
        smaller id, and a query never matches its own id. The result is empty if the index or
        ``queries`` is empty.
        """
        queries = materialize(self._with_order(_get_valid_embeddings(queries)))
        n_blocks = max(1, math.ceil(queries.count() / self.design.block_rows))
        query_rows = queries.withColumn("block", _hash_partition_id(n_blocks))
        query_rows = query_rows.withColumn(
            "shard", _explode_partition_ids(self._shards)
        )
        rows = self.vectors.withColumn("block", _explode_partition_ids(n_blocks))
        rows = rows.unionByName(query_rows, allowMissingColumns=True)
        files = self.inverted_files.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )
        search_group = partial(
            _search_shard, self.design, self.pivots.shape[1], self.rerank_share
        )
        cogrouped = files.groupBy("shard", "block").cogroup(
            rows.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda files, rows: search_group(files, rows),
            "query_id bigint, vec_id bigint, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self.design.neighbours)

    def _with_order(self, rows: DataFrame) -> DataFrame:
        pivots, depth = self.pivots, self.design.depth

        def compute_order(vectors: pa.Array) -> list[pa.Array]:
            order = _nearest_pivots(_to_matrix(vectors, pivots.shape[1]), pivots, depth)
            return [to_list_array(order.ravel(), depth * np.arange(len(order) + 1))]

        slice_size = _VECTORS_PER_SLICE * pivots.shape[1]
        return with_computed_columns(
            rows, "embedding", compute_order, "order array<int>", slice_size
        )


class _Shard:
    """In-memory inverted files for one shard, with vectors indexed from 0."""

    def __init__(
        self,
        design: IndexConfig,
        norms: np.ndarray,
        pivots: np.ndarray,
        vector_indices: np.ndarray,
        positions: np.ndarray,
    ):
        by_pivot = np.argsort(pivots, kind="stable")
        self._sizes = np.bincount(pivots, minlength=design.pivots)
        split_points = lengths_to_offsets(self._sizes)[1:-1]
        self._numbers = np.split(vector_indices[by_pivot], split_points)
        self._heights = np.split(
            (design.depth - positions[by_pivot]).astype(np.int16), split_points
        )
        self._norms = norms
        self._own_heights = np.arange(design.depth, 0, -1, dtype=np.int16)
        self._farthest = design.depth * (design.depth + 1)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance from the query's pivot order.

        A pivot missing from an order is treated as ranking just after its last position.
        """
        pivot_ids = order.tolist()
        vector_indices = np.concatenate([self._numbers[pivot] for pivot in pivot_ids])
        rank_weights = np.concatenate([self._heights[pivot] for pivot in pivot_ids])
        overlap = np.minimum(
            rank_weights, np.repeat(self._own_heights, self._sizes[order])
        )
        return self._farthest - 2 * np.bincount(
            vector_indices, overlap, len(self._norms)
        )

    def promise(self, order: np.ndarray) -> np.ndarray:
        """Score each vector as its norm times an optimistic, footrule-based cosine estimate."""
        return self._norms * (1 - 0.8 * (self.footrule(order) / self._farthest) ** 2)


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = embeddings.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select unit pivots by farthest-first traversal, padding small samples with random vectors."""
    padding = np.random.default_rng(0).normal(
        size=(max(n_pivots - len(sample), 0), sample.shape[1])
    )
    candidates = np.vstack([sample, padding])
    candidates /= _l2_norms(candidates)[:, None]
    max_similarity = np.full(len(candidates), -np.inf)
    selected = []
    for _ in range(n_pivots):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _VECTORS_PER_SLICE + 1)
    return np.vstack(
        [np.argsort(-chunk @ pivots.T)[:, :depth].astype(np.int32) for chunk in chunks]
    )


def _calibrate_rerank_fraction(
    sample: np.ndarray, pivots: np.ndarray, design: IndexConfig
) -> float:
    """Return the fraction of the sample that must be reranked to reach the target recall."""
    if len(sample) <= design.neighbours + 1:
        return 1.0
    orders = _nearest_pivots(sample, pivots, design.depth)
    vector_indices, positions = np.indices(orders.shape).reshape(2, -1)
    shard = _Shard(design, _l2_norms(sample), orders.ravel(), vector_indices, positions)
    ranks = []
    for query_idx in range(min(_CALIBRATION_QUERIES, len(sample))):
        nearest = np.argsort(-(sample @ sample[query_idx]))
        nearest = nearest[nearest != query_idx][: design.neighbours]
        approx_scores = shard.promise(orders[query_idx])
        ranks.append(1 + (approx_scores > approx_scores[nearest, None]).sum(axis=1))
    return float(np.quantile(ranks, design.target_recall)) / len(sample)


def _search_shard(
    design: IndexConfig,
    width: int,
    rerank_share: float,
    files: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Return the top matches in one shard for each query in one block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    queries = rows.filter(rows["order"].is_valid()) if len(files) else []
    if len(queries):
        indexed_rows = rows.filter(rows["order"].is_null()).sort_by("vec_id")
        ids = indexed_rows["vec_id"].to_numpy()
        vectors = _to_matrix(indexed_rows["embedding"].combine_chunks(), width)
        postings = files["posted"].combine_chunks()
        posting_ids, positions = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        pivots = np.repeat(files["pivot"].to_numpy(), postings.value_lengths())
        shard = _Shard(
            design, _l2_norms(vectors), pivots, ids.searchsorted(posting_ids), positions
        )
        n_rerank = min(
            len(ids), max(design.neighbours + 1, math.ceil(rerank_share * len(ids)))
        )
        orders = (
            queries["order"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, design.depth)
        )
        query_vectors = _to_matrix(queries["embedding"].combine_chunks(), width)
        for query_id, query, order in zip(
            queries["vec_id"].to_numpy(), query_vectors, orders, strict=True
        ):
            approx_scores = shard.promise(order)
            threshold = np.partition(approx_scores, -n_rerank)[-n_rerank]
            candidates = np.flatnonzero(
                (approx_scores >= threshold) & (ids != query_id)
            )
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[: design.neighbours]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
