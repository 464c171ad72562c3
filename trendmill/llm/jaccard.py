"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017), at two levels.

- Posting lists are split into blocks of equal set size, ordered by position. A probe skips blocks
  that it cannot match, and stops scanning a block at the first entry that fails the position filter.
- Highly similar sets are grouped into families. The most central set is the leader, and each
  follower is stored as a delta from it. A family probes the index as a single entry, and a
  follower's overlaps are computed incrementally from its leader's using only the delta.

The cost of a group of duplicates or near-duplicates is therefore linear in its size, not quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from trendmill.llm.components import connected_components
from trendmill.llm.shingles import ShingledCorpus, total_weight
from trendmill.llm.spread import salted_join
from trendmill.operators.joins import broadcast_if_small
from trendmill.runtime import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# A block holds at most 2 ** _BLOCK_BITS entries.
_BLOCK_BITS = 7


class JaccardJoin:
    """Match ``docs`` whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Texts of any length are split on ASCII whitespace, with A to Z lowercased. A text with fewer
    than ``width`` words yields one shingle. A null text or one without words has an empty set and
    matches nothing. The threshold is inclusive. Shingles are compared by 64-bit hashes.

    Only ``doc_id`` and ``text`` are read. Rows with a null id are ignored, and duplicate ids are
    deduplicated by keeping the largest set. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100.")
        self._percent = percent
        self._corpus = ShingledCorpus(docs, width)
        self._sets = self._corpus.weighted_sets(percent)
        self._members = materialize(self._form_families())
        self._entries = self._members.select(
            "set_id", "size", "leader", inline("prefix")
        )
        self._meetings = materialize(self._meet_families())

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component. Families whose
        leaders match are already connected, so their member pairs are not evaluated.
        """
        leader_pairs = self._meetings.select(
            col("visitor").alias("set_id"), "leader"
        ).distinct()
        leader_edges = self._compare(materialize(leader_pairs)).filter(
            self._similar("leader_size")
        )
        leader_edges = materialize(
            leader_edges.select(col("set_id").alias("visitor"), "leader")
        )
        unresolved_pairs = self._meetings.filter("has_followers").join(
            leader_edges, leader_edges.columns, "left_anti"
        )
        edges = self._members.select("set_id", "leader").union(leader_edges)
        edges = edges.union(
            self._derive_links(unresolved_pairs).select("set_id", "member")
        )
        set_components = connected_components(edges).withColumnRenamed("node", "set_id")
        sets = self._corpus.distinct.join(set_components, "set_id", "left")
        return self._per_document(sets, coalesce("component", "set_id"), "component_id")

    def membership(self) -> DataFrame:
        """Return each ``doc_id``, its ``n_shingles`` and ``set_id``, the smallest id with that set."""
        return self._per_document(self._corpus.distinct, col("set_id"), "set_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``set_id`` < ``other_id``, with ``similarity``.

        Intended for inspecting a corpus. Output is quadratic in the size of a near-duplicate group.
        """
        follower_entries = self._entries.filter(col("set_id") != col("leader"))
        self_pairs = follower_entries.select(
            "element", col("leader").alias("visitor"), "leader"
        ).distinct()
        edges = self._derive_links(
            self._meetings.drop("has_followers").unionByName(self_pairs)
        )
        union_size = col("size") + col("member_size") - col("overlap")
        return edges.select(
            least("set_id", "member").alias("set_id"),
            greatest("set_id", "member").alias("other_id"),
            (col("overlap") / union_size).alias("similarity"),
        ).distinct()

    def _similar(self, other_size_col: str) -> Column:
        union_size = col("size") + col(other_size_col) - col("overlap")
        return 100 * col("overlap") >= self._percent * union_size

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Compute each set's ``overlap`` with ``leader`` and its ``added`` and ``removed`` elements."""
        sets = self._sets.select("set_id", "size", "elements")
        leaders = sets.toDF("leader", "leader_size", "leader_elements")
        joined = salted_join(salted_join(pairs, sets, ["set_id"]), leaders, ["leader"])
        return joined.select(
            "set_id",
            "size",
            "leader",
            "leader_size",
            array_except("elements", "leader_elements").alias("added"),
            array_except("leader_elements", "elements").alias("removed"),
            total_weight(array_intersect("elements", "leader_elements")).alias(
                "overlap"
            ),
        )

    def _form_families(self) -> DataFrame:
        """Assign each set a ``leader``, possibly itself, and compute its delta from that leader.

        The head of a posting list is its most central set within a size band. Each set is compared
        with the head that covers most of its prefix, and follows it if they meet the threshold.
        """
        size_band = floor(log(1.5, "size")).alias("band")
        entries = self._sets.select(
            "set_id", "rank", size_band, inline("prefix"), "size"
        )
        heads = entries.groupBy("element", "band").agg(
            F.min(when(col("reach") >= col("size"), col("rank"))).alias("head"),
            count("*").alias("n_entries"),
        )
        heads = materialize(heads.filter(isnotnull("head")))
        candidate_leaders = (
            salted_join(entries, heads, ["element", "band"], left_rows="n_entries")
            .filter(col("head") < col("rank"))
            .groupBy("set_id", "head")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("set_id")
            .agg(min_by("head.set_id", struct(-col("votes"), "head")).alias("leader"))
        )
        followers = self._compare(materialize(candidate_leaders)).filter(
            self._similar("leader_size")
        )
        empty_array = array().cast("array<bigint>")
        return self._sets.join(followers.drop("size"), "set_id", "left").select(
            "set_id",
            "size",
            "prefix",
            coalesce("leader", "set_id").alias("leader"),
            coalesce("added", empty_array).alias("added"),
            coalesce("removed", empty_array).alias("removed"),
        )

    def _meet_families(self) -> DataFrame:
        """Find candidate family pairs in each posting list; ``visitor`` is the smaller family.

        A family's entry has its members' minimum ``size`` and maximum ``reach`` (the largest set
        size it can match). In any viable pair the smaller entry has ``reach >= size``, so only
        those entries need to be indexed.
        """
        follower_count = count_if(col("set_id") != col("leader")).alias("followers")
        families = materialize(
            self._entries.groupBy("element", "leader").agg(
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                struct(follower_count, "leader").alias("item"),
            )
        ).drop("leader")
        candidates = _probe_index(
            families, families.filter(col("reach") >= col("size")), ["element"]
        )
        larger_family = greatest("item", "found")
        return candidates.select(
            "element",
            least("item", "found")["leader"].alias("visitor"),
            larger_family["leader"].alias("leader"),
            (larger_family["followers"] > 0).alias("has_followers"),
        ).distinct()

    def _derive_links(self, family_pairs: DataFrame) -> DataFrame:
        """Return matches between the probing family's ``set_id`` and the indexed family's ``member``.

        Each probing set is compared with the indexed family's leader once. Its overlap with each
        candidate follower is computed incrementally from that result.
        """
        probe_entries = self._entries.withColumnsRenamed(
            {"leader": "visitor", "set_id": "item"}
        )
        probes = materialize(
            salted_join(
                probe_entries, materialize(family_pairs), ["element", "visitor"]
            )
        )
        index_entries = self._entries.withColumnRenamed("set_id", "item")
        candidates = _probe_index(probes, index_entries, ["element", "leader"]).select(
            col("item").alias("set_id"), "leader", col("found").alias("member")
        )
        candidates = materialize(candidates.distinct())
        leader_overlaps = materialize(
            self._compare(candidates.select("set_id", "leader").distinct())
        )
        member_deltas = self._members.select("set_id", "size", "added", "removed").toDF(
            "member", "member_size", "member_added", "member_removed"
        )
        pairs = salted_join(candidates, leader_overlaps, ["set_id", "leader"])
        pairs = salted_join(pairs, member_deltas, ["member"])
        overlap_gain = total_weight(array_intersect("member_added", "added"))
        overlap_loss = total_weight(array_except("member_removed", "removed"))
        member_overlaps = pairs.withColumn(
            "overlap", col("overlap") + overlap_gain - overlap_loss
        )
        return member_overlaps.filter(self._similar("member_size"))

    def _per_document(
        self, sets: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        labels = materialize(sets.select("digest", "copies", label.alias("label")))
        members = salted_join(
            self._corpus.members, labels, ["digest"], left_rows="copies"
        )
        doc_label = when(col("size") > 0, col("label")).otherwise(col("doc_id"))
        return members.select(
            "doc_id", col("size").alias("n_shingles"), doc_label.alias(output_col)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each :class:`JaccardJoin` component.

    All columns are preserved. Rows with a null id are kept, and rows that share an id are kept or
    dropped together.
    """
    components = JaccardJoin(docs, width, percent).components()
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _probe_index(
    probes: DataFrame, entries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Pair each probe's ``item`` with the candidates (``found``) in its posting list.

    A pair qualifies if each side's ``size`` is within the other's ``reach``. Blocks are pruned by
    their set size or first entry. In the remaining blocks, a binary search finds the first
    failing entry and all later ones are skipped.
    """
    sort_keys = [*join_keys, "size", desc("reach"), "item"]
    blocks = materialize(
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("run", shiftright(monotonically_increasing_id(), _BLOCK_BITS))
        .groupBy(*join_keys, col("size").alias("block_size"), "run")
        .agg(
            sort_array(collect_list(struct("reach", "item")), asc=False).alias("block")
        )
    )

    def passes_filter(index: Column | int) -> Column:
        return get("block", index)["reach"] >= col("size")

    n_passing = aggregate(
        lit([1 << bit for bit in range(_BLOCK_BITS, -1, -1)]),
        lit(0),
        lambda acc, step: when(passes_filter(acc + step - 1), acc + step).otherwise(
            acc
        ),
    )
    return (
        salted_join(probes, blocks, join_keys)
        .filter((col("block_size") <= col("reach")) & passes_filter(0))
        .select(
            *join_keys,
            "item",
            explode(F.slice("block", 1, n_passing)["item"]).alias("found")
        )
        .filter(col("item") != col("found"))
    )
