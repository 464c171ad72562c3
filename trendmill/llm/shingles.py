"""Represent documents as compressed sets of word shingles for a set-similarity join.

Two lossless reductions are applied. A shingle unique to one set contributes to that set's size but
not to any intersection, so it is only counted. Shingles that appear in exactly the same sets always
co-occur, so they are merged into one weighted element. This reduces a pair of near-duplicates from
hundreds of shingles to a few elements.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from trendmill.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from trendmill.llm.spread import salted_join
from trendmill.operators.joins import broadcast_if_small
from trendmill.runtime import materialize

# Each element is packed into one integer: a hash in the high bits and its weight in the low bits.
_WEIGHT_BITS = 8
_MAX_WEIGHT = (1 << _WEIGHT_BITS) - 1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_shingles(docs: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and 64-bit ``shingles``.

    ``shingles`` only includes hashes in the lowest ``share`` fraction of the hash range.
    """
    compute = partial(_compute_shingle_sets, width=width, share=share)
    schema = "size bigint, digest binary, shingles array<bigint>"
    return with_computed_columns(
        docs.withColumnRenamed("text", "shingles"), "shingles", compute, schema
    )


def total_weight(elements: Column) -> Column:
    """Return the number of shingles represented by an array of weighted elements."""
    zero = lit(0).cast("bigint")
    return aggregate(elements, zero, lambda acc, x: acc + x.bitwiseAND(_MAX_WEIGHT))


class ShingledCorpus:
    """Materialized tables describing the shingle sets of ``docs``.

    ``members`` has ``doc_id``, ``size`` and ``digest`` for every document. ``distinct`` has
    ``digest``, ``size``, ``copies`` and ``set_id`` (the smallest ``doc_id``) for every unique set.
    """

    def __init__(self, docs: DataFrame, width: int):
        if width < 1:
            raise ValueError("width must be at least 1.")
        self._width = width
        self._docs = docs.select("doc_id", col("text").cast("string")).dropna(
            subset="doc_id"
        )
        digests_by_doc = with_shingles(self._docs, width, share=0).groupBy("doc_id")
        self.members = materialize(
            digests_by_doc.agg(F.max(struct("size", "digest")).alias("set")).select(
                "doc_id", "set.*"
            )
        )
        self.distinct = materialize(
            self.members.groupBy("digest", "size").agg(
                F.min("doc_id").alias("set_id"), count("*").alias("copies")
            )
        )

    def weighted_sets(self, percent: int) -> DataFrame:
        """Return the sets that could reach ``percent`` similarity, as weighted elements.

        ``prefix`` lists the rarest elements for prefix filtering: any similar set must contain at
        least one of them. Each has a ``reach``, the maximum size of a set that can still be similar
        if that element is the first one in common. Reach decreases with position in the set.
        ``rank`` orders sets by ascending fraction of unique shingles, so the most central set in a
        cluster of near-duplicates comes first.
        """
        suffix_window = Window.partitionBy("set_id").orderBy(
            desc("frequency"), desc("element")
        )
        suffix_weight = F.sum("weight").over(
            suffix_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with _shuffle_cleanup_enabled(self._docs.sparkSession):
            elements = self._elements(self._linkable(percent)).withColumn(
                "remaining", suffix_weight
            )
        max_match_size = expr(
            f"remaining * {100 + percent} DIV {percent} - size"
        ).alias("reach")
        in_prefix = 100 * col("remaining") >= percent * col("size")
        rank = struct(
            (1 - F.sum("weight") / col("size")).alias("own_share"),
            (-F.min("frequency")).alias("rarity"),
            "set_id",
        )
        sets = elements.groupBy("set_id", "size").agg(
            collect_list("element").alias("elements"),
            collect_list(
                when(in_prefix, struct("element", "weight", max_match_size))
            ).alias("prefix"),
            rank.alias("rank"),
        )
        return materialize(sets.filter(size("prefix") > 0))

    def _linkable(self, percent: int) -> DataFrame:
        """Return the full shingle sets, pruning those known to have too many unique shingles.

        A set in which over ``100 - percent`` percent of shingles are unique cannot match any other.
        Counting over a somewhat larger fraction of the hash range, across all documents, is enough
        to prune most sets.
        """
        share = min(1.0, (100 - percent) / 75)
        set_hash = xxhash64("digest").alias("holder")
        sampled = with_shingles(self._docs, self._width, share)
        unique_counts = (
            sampled.select(set_hash, explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
            .filter(col("holder") == col("last_holder"))
            .groupBy("holder")
            .agg(count("*").alias("own"))
        )
        sets = self.distinct.filter(col("size") > 0).select("*", set_hash)
        sets = sets.join(unique_counts, "holder", "left")
        max_overlap = col("size") - coalesce("own", lit(0))
        candidates = sets.filter(100 * max_overlap >= percent * col("size")).select(
            col("set_id").alias("doc_id"), col("digest").alias("chosen_digest")
        )
        shingled = with_shingles(
            self._docs.join(broadcast_if_small(candidates), "doc_id"), self._width
        )
        return materialize(
            shingled.filter(col("digest") == col("chosen_digest"))
            .select(col("doc_id").alias("set_id"), "size", "shingles")
            .dropDuplicates(["set_id"])
        )

    @staticmethod
    def _elements(sets: DataFrame) -> DataFrame:
        """Return one row per set and element, splitting elements that exceed the maximum weight."""
        exploded = sets.select("set_id", "size", explode("shingles").alias("shingle"))
        shared_shingles = exploded.groupBy("shingle").agg(
            count("*").alias("frequency"), bit_xor(xxhash64("set_id")).alias("holders")
        )
        shared_shingles = materialize(shared_shingles.filter(col("frequency") > 1))
        shingle_groups = (
            salted_join(exploded, shared_shingles, ["shingle"], left_rows="frequency")
            .groupBy("set_id", "size", "frequency", "holders")
            .agg(count("*").alias("total"))
            .withColumn("rest", explode(sequence("total", lit(1), lit(-_MAX_WEIGHT))))
            .withColumn("weight", least("rest", lit(_MAX_WEIGHT)))
        )
        element = shiftleft(xxhash64("holders", "rest"), _WEIGHT_BITS) + col("weight")
        return shingle_groups.select(
            "set_id", "size", "frequency", "weight", element.alias("element")
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily delete shuffle files after each query, for steps that materialize results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_shingle_sets(texts: pa.Array, width: int, share: float) -> list[pa.Array]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    ngram_hashes = _rolling_hashes(hashes, width)
    hash_limit = int(share * 2**64)
    sizes, digests, sampled = [], [], []
    for start, end in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        if end - start >= width:
            doc_shingles = np.sort(ngram_hashes[start : end - width + 1])
            doc_shingles = doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]
        else:
            doc_shingles = _rolling_hashes(hashes[start:end], max(end - start, 1))
        sizes.append(len(doc_shingles))
        digests.append(xxhash.xxh3_128_digest(doc_shingles.tobytes()))
        sampled.append(doc_shingles[doc_shingles < hash_limit])
    shingles = to_list_array(
        np.concatenate(sampled).view(np.int64),
        lengths_to_offsets(list(map(len, sampled))),
    )
    return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), shingles]


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes
