"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are lossless: wherever the allowed substitutions fall in a window, at least one mask placement
avoids them all. Documents and benchmark items are joined on the seed, and the window around each
candidate match is verified word by word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trendmill.llm.spread import salted_join
from trendmill.operators.joins import broadcast_if_small
from trendmill.runtime import materialize

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"ぁ-ヺ㐀-鿿"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Maximum number of 64-bit rows in the seed Bloom filter, regardless of benchmark size.
BLOOM_FILTER_ROWS = 1 << 22


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: ``window`` consecutive item words with at most ``substitutions`` replaced.

    Items shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words are ignored because they could match by chance. Raises ValueError if the
    masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: Sequence[str] = ("1101111", "111010011")

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the shortest mask and the window."
            )
        seed_positions = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask, shift in self.placements()
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in seed_positions
            ):
                raise ValueError(
                    f"The masks miss substitutions at the words {substituted}."
                )

    def placements(self) -> list[tuple[str, int]]:
        """Return every ``(mask, shift)`` pair that fits inside the window."""
        return [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and zero-based ``word`` index where a benchmark overlap starts.

    Each row has the ``item_id``, ``n_words`` and ``substitutions`` of the closest item, with ties
    broken by the smallest id. Words are lowercased runs of letters and digits. Texts may be of any
    length; null and empty texts have no words. Duplicate items do not affect the result. Rows with
    the same id, including null, are grouped together. The result is empty if either input is empty.
    Only the id and ``text`` columns are read, and only the context around seed hits is shuffled.
    """
    seeds = materialize(_build_benchmark_seeds(benchmark, rule))
    candidates = materialize(_find_candidate_seeds(docs, seeds, rule))
    start = col("place") - col("shift")
    length = size("window")
    doc_window = F.slice("context", start - col("context_start") + 1, length)
    mismatches = F.filter(
        zip_with(doc_window, "window", lambda a, b: a != b), lambda differs: differs
    )
    match = struct(
        size(mismatches).alias("substitutions"), "item_id", length.alias("n_words")
    )
    return (
        salted_join(candidates, seeds, ["seed"])
        .filter(
            (start >= 0) & (start + length <= col("context_start") + size("context"))
        )
        .groupBy("doc_id", start.cast("bigint").alias("word"))
        .agg(F.min(match).alias("match"))
        .select(
            "doc_id", "word", "match.item_id", "match.n_words", "match.substitutions"
        )
        .filter(col("substitutions") <= _max_substitutions(col("n_words"), rule))
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Summarize the results of :func:`find_benchmark_overlaps` for each row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_overlaps`` and the sorted ``item_ids``, plus the
    ``first_word`` and ``last_word`` covered and the ``fewest_substitutions``. The last three are
    null for uncontaminated documents.
    """
    overlap_stats = (
        find_benchmark_overlaps(docs, benchmark, rule).groupBy(
            col("doc_id").alias("id")
        )
    ).agg(
        count("*").alias("n_overlaps"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("word").alias("first_word"),
        F.max(col("word") + col("n_words") - 1).alias("last_word"),
        F.min("substitutions").alias("fewest_substitutions"),
    )
    return (
        docs.select("doc_id").join(overlap_stats, equal_null("doc_id", "id"), "left")
    ).select(
        "doc_id",
        isnotnull("n_overlaps").alias("contaminated"),
        coalesce("n_overlaps", lit(0)).alias("n_overlaps"),
        coalesce("item_ids", array()).alias("item_ids"),
        "first_word",
        "last_word",
        "fewest_substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_benchmark_overlaps`; keep the rest as is."""
    overlaps = find_benchmark_overlaps(docs, benchmark, rule)
    contaminated_ids = broadcast_if_small(overlaps.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _max_substitutions(length: Column, rule: OverlapRule) -> Column:
    return when(length == rule.window, rule.substitutions).otherwise(0)


def _word_hashes() -> Column:
    words = regexp_extract_all(lower(col("text").cast("string")), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _seed_hash(words_col: str, start: Column | int, mask: str) -> Column:
    return xxhash64(
        lit(int(mask, 2)),
        *(get(words_col, start + pos) for pos in _set_bit_positions(mask)),
    )


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a ``seed`` and ``shift`` row per mask placement in each distinct item ``window``."""
    length = least(size("words"), lit(rule.window))
    windows = (
        benchmark.select("item_id", _word_hashes())
        .filter(size("words") >= rule.min_words)
        .withColumn("start", explode(sequence(lit(1), size("words") - length + 1)))
        .groupBy(F.slice("words", col("start"), length).alias("window"))
        .agg(F.min("item_id").alias("item_id"))
    )
    seed_structs = [
        when(
            size("window") >= shift + len(mask),
            struct(
                lit(shift).alias("shift"),
                _seed_hash("window", shift, mask).alias("seed"),
            ),
        )
        for mask, shift in rule.placements()
    ]
    return windows.select("*", inline(array_compact(array(*seed_structs))))


def _find_candidate_seeds(
    docs: DataFrame, seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the document seeds that pass the benchmark's Bloom filter, with their context words."""
    slot = col("seed").bitwiseAND(BLOOM_FILTER_ROWS - 1)
    bits = [
        expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in (40, 46, 52)
    ]
    bits = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = seeds.groupBy(slot.alias("slot")).agg(bit_or(bits).alias("bits"))
    max_shift = rule.window - min(map(len, rule.masks))
    context_start = greatest(col("place") - max_shift, lit(0))
    context = F.slice("words", context_start + 1, max_shift + rule.window)
    # With a non-outer explode, the optimizer would tokenize each text again to filter empty arrays.
    exploded_df = docs.select("doc_id", _word_hashes()).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    seed_hashes = array(
        *(_seed_hash("words", col("place"), mask) for mask in rule.masks)
    )
    in_bloom_filter = (slot == col("slot")) & (bits.bitwiseAND(col("bits")) == bits)
    return (
        exploded_df.withColumn("seed", explode(seed_hashes))
        .join(broadcast(bloom_filter), in_bloom_filter)
        .withColumns({"context": context, "context_start": context_start})
        .select("doc_id", "place", "seed", "context", "context_start")
    )
