"""A toxicity classifier trained by weak supervision.

Lexicon and regex labeling functions vote on every document. A generative label model estimates
their accuracies and correlations from their agreement, and converts each document's votes into the
probability that it is toxic. A logistic regression is then trained on these soft labels. Manual
labels are optional: they add labeling functions based on learned lexicons and anchor the label
model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    nvl,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from trendmill.llm.label_model import LabelModel
from trendmill.llm.spread import hash_sample
from trendmill.runtime import checkpoint, materialize, create_small_dataframe

# Abusive English words, by category.
LEXICONS = {
    "insult": "idiot idiots moron morons imbecile cretin stupid dumb loser losers clown jerk",
    "contempt": "pathetic worthless disgusting despicable vile repulsive",
    "dehumanising": "scum scumbag trash vermin filth subhuman",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch",
}
# English words that indicate a non-toxic text.
COURTESY_WORDS = "please thanks thank grateful appreciate kindly regards sorry"

# Regexes for abusive phrases, matched against lowercased text.
PATTERNS = {
    "attack": r"you(?: are|'re) (?:such an?|nothing but|a waste of|an? (?:complete|total|utter))\b",
    "threat": r"(?:kill|hurt|punch|strangle) you(?:rself)?\b|hope you die\b",
    "dismissal": r"(?:shut up|get lost|go to hell|nobody likes you)\b",
    "masked": r"(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|id[1!]ot|a\$\$hole)\b",
}
# Every pattern match contains one of these tokens, so texts without any can skip the regex search.
_PATTERN_CUES = "you yourself shut lost hell k ck t tch ot hole"

# Texts scoring at or above this threshold are classified as toxic.
TOXIC_CUTOFF = 0.3

# Maximum number of rows used to learn the lexicons, and to fit the classifier.
SAMPLE_ROWS = 20_000

# A lexicon is dense in a text if it has at least two hits, and at least one per this many words.
_DENSE_WORDS = 150
# Minimum likelihood-ratio statistic (p = 0.001) and minimum precision for a learned term.
_MIN_EVIDENCE = 10.8
_MIN_PRECISION = 0.7
_MAX_TERMS = 5_000
_STEM_LENGTH = 4
_WORD_BUCKETS = 1 << 15
_ROWS_PER_TASK = 5_000


class LabelingFunction(NamedTuple):
    """A rule that either votes for one label or abstains."""

    name: str
    vote: int
    fires: Column


@dataclass(frozen=True)
class LabelingFunctionSet:
    """The built-in labeling functions, plus those based on learned words and stems (prefixes)."""

    learned_words: Sequence[str] = ()
    learned_stems: Sequence[str] = ()

    @property
    def _lexicons(self) -> Mapping[str, list[str]]:
        built_in = {name: words.split() for name, words in LEXICONS.items()}
        return built_in | {"learned_words": list(self.learned_words)}

    def voters(self) -> list[LabelingFunction]:
        """Return the labeling functions, defined over the columns of :meth:`count_hits`.

        Any long text contains some learned term by chance, so the hit threshold for learned
        lexicons grows with the square root of the text's length.
        """
        dense_threshold = col("n_words") / _DENSE_WORDS
        presence_flags = {name: col(name) > 0 for name in LEXICONS}
        for name in ("learned_words", "learned_stems"):
            presence_flags[name] = col(name) >= greatest(sqrt(dense_threshold), lit(1))
        lexicon_lfs = []
        for name, is_present in presence_flags.items():
            lexicon_lfs.append(LabelingFunction(f"any_{name}", 1, is_present))
            lexicon_lfs.append(
                LabelingFunction(
                    f"dense_{name}", 1, col(name) >= greatest(dense_threshold, lit(2))
                )
            )
        is_abusive = greatest(*presence_flags.values()) | (greatest(*PATTERNS) > 0)
        return [
            LabelingFunction("nothing_abusive", 0, ~is_abusive),
            LabelingFunction("courteous", 0, col("courtesy") > 0),
            *lexicon_lfs,
            *(
                LabelingFunction(f"{name}_pattern", 1, col(name) > 0)
                for name in PATTERNS
            ),
        ]

    def count_hits(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``words``, lexicon and pattern hit counts, and ``votes`` for each row.

        ``votes`` is a bitmask with one bit per labeling function.
        """
        lexicons = self._lexicons | {
            "courtesy": COURTESY_WORDS.split(),
            "cues": _PATTERN_CUES.split(),
        }
        vocabulary = sorted({word for words in lexicons.values() for word in words})
        stems = list(self.learned_stems)
        tokenized = _with_words(docs.select("doc_id", "text")).select(
            "*",
            F.size("words").alias("n_words"),
            F.filter("words", lambda word: word.isin(vocabulary)).alias("listed"),
            F.size(F.filter("words", lambda word: _stem(word).isin(stems))).alias(
                "learned_stems"
            ),
        )
        lexicon_hits = {
            name: _count_lexicon_words("listed", words)
            for name, words in lexicons.items()
        }
        pattern_hits = {
            name: _count_matches(pattern) for name, pattern in PATTERNS.items()
        }
        vote_bits = [
            lf.fires.cast("int") * (1 << bit) for bit, lf in enumerate(self.voters())
        ]
        return (
            tokenized.withColumns(lexicon_hits)
            .withColumns(pattern_hits)
            .withColumn("votes", sum(vote_bits))
        )

    def features(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``votes`` and ``features`` (term frequencies and votes) per row."""
        indicators = {lf.name: lf.fires.cast("double") for lf in self.voters()}
        stages = [
            HashingTF(inputCol="words", outputCol="counts", numFeatures=_WORD_BUCKETS),
            Normalizer(inputCol="counts", outputCol="frequencies"),
            VectorAssembler(
                inputCols=["frequencies", *indicators], outputCol="features"
            ),
        ]
        features_df = PipelineModel(stages).transform(
            self.count_hits(docs).withColumns(indicators)
        )
        # Drop VectorAssembler's per-slot metadata, which would bloat every downstream query plan.
        return features_df.select("doc_id", "votes", "features").withMetadata(
            "features", {}
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, label model and classifier (None if there was no training data)."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    classifier: LogisticRegressionModel | None

    def score(self, docs: DataFrame, cutoff: float = TOXIC_CUTOFF) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` for each row.

        ``predicted`` is 1 if the score is at least ``cutoff``. The score depends only on the full
        ``text``, so duplicates score the same. A null text is treated as empty, and an empty one
        scores like any non-abusive text. No other column is read.
        """
        if self.classifier:
            scored = self.classifier.transform(self.panel.features(docs))
            scored = scored.select(
                "doc_id", vector_to_array("probability")[1].alias("score")
            )
        else:
            scored = docs.select("doc_id", lit(0.0).alias("score"))
        return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))

    def voter_table(self, spark: SparkSession) -> DataFrame:
        """Return each labeling function's estimated accuracy and correlation with its parent."""
        names, votes, _ = zip(*self.panel.voters(), strict=True)
        accuracies = self.label_model.accuracies(np.array(votes)).tolist()
        correlations = self.label_model.correlations().tolist()
        records = [
            (names[i], votes[i], accuracies[i], names[parent], correlations[i][parent])
            for i, parent in enumerate(self.label_model.parents.tolist())
        ]
        schema = "voter string, vote int, accuracy double, depends_on string, correlation double"
        return create_small_dataframe(spark, records, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` and optional 0/1 ``toxic`` labels by ``doc_id``.

    The label model is fitted to the votes on all documents. The lexicons and the classifier are
    each fitted on at most ``sample_rows`` documents. Null labels and ids are ignored, and a
    document with conflicting labels counts as toxic. If ``docs`` is empty, the model scores all
    texts as 0.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    labels = (
        create_small_dataframe(spark, [], "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    lf_set = _build_lexicons(_sample(docs, labels, sample_rows))

    # The driver collects at most three rows per vote pattern, regardless of corpus size.
    votes_df = (
        lf_set.count_hits(docs).select("doc_id", "votes").join(labels, "doc_id", "left")
    )
    votes_df = materialize(votes_df)
    vote_counts = votes_df.groupBy("votes", "toxic").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    vote_masks = vote_counts["votes"].to_numpy()
    votes = np.array([lf.vote for lf in lf_set.voters()])
    fired = vote_masks[:, None] >> np.arange(len(votes)) & 1
    known_labels = vote_counts["toxic"].to_numpy().astype(float)
    label_model = LabelModel.fit(
        fired, vote_counts["count"].to_numpy(), known_labels, votes
    )

    posteriors = dict(
        zip(vote_masks.tolist(), label_model.posterior(fired).tolist(), strict=True)
    )
    posteriors = create_small_dataframe(
        spark, posteriors.items(), "votes int, chance double"
    )
    weak_labels = (
        votes_df.join(broadcast(posteriors), "votes").dropna(subset="doc_id")
    ).select("doc_id", coalesce("toxic", "chance").alias("chance"))
    weak_labels = weak_labels.groupBy("doc_id").agg(avg("chance").alias("chance"))
    classifier = _fit_classifier(lf_set, docs, weak_labels, sample_rows)
    return ToxicityModel(lf_set, label_model, classifier)


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    return docs.join(broadcast(hash_sample(labels, "doc_id", size)), "doc_id")


def _with_words(docs: DataFrame) -> DataFrame:
    lowercased = docs.withColumn(
        "text", lower(coalesce(col("text").cast("string"), lit("")))
    )
    words = regexp_extract_all("text", lit(r"\p{IsAlphabetic}+"), 0)
    return lowercased.withColumn("words", words)


def _stem(word: Column) -> Column:
    return substring(word, 1, _STEM_LENGTH)


def _count_lexicon_words(column: str, words: list[str]) -> Column:
    return F.size(F.filter(column, lambda word: word.isin(words)))


def _count_matches(pattern: str) -> Column:
    matches = regexp_count("text", lit(rf"\b(?:{pattern})"))
    return when(col("cues") > 0, matches).otherwise(0)


def _build_lexicons(labeled_docs: DataFrame) -> LabelingFunctionSet:
    """Learn the words and stems overrepresented in toxic texts, controlling for text length.

    Near-duplicates of one toxic text would inflate the counts of all its words. They usually share
    the same MinHash over word trigrams, so texts are deduplicated on that hash and the label.
    """
    trigram_hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    texts = _with_words(labeled_docs).select(
        "toxic",
        array_min(trigram_hashes).alias("sketch"),
        array_distinct("words").alias("words"),
    )
    texts = materialize(
        texts.groupBy("sketch", "toxic").agg(F.min("words").alias("words"))
    )
    word_counts = dict(texts.groupBy("toxic").agg(F.sum(F.size("words"))).collect())
    if not (word_counts.get(0) and word_counts.get(1)):
        return LabelingFunctionSet()
    base_rate = word_counts[1] / (word_counts[0] + word_counts[1])

    def select_toxic_terms(terms: Column) -> list[str]:
        term_stats = (
            texts.select("toxic", explode(terms).alias("term")).groupBy("term")
        ).agg(count("*").alias("n"), avg("toxic").alias("share"))
        p_toxic = col("share")
        p_clean = 1 - col("share")
        kl_divergence = p_toxic * log(p_toxic / base_rate) + nvl(
            p_clean * log(p_clean / (1 - base_rate)), lit(0)
        )
        g_statistic = 2 * col("n") * kl_divergence
        significant = term_stats.filter(
            (p_toxic >= max(_MIN_PRECISION, base_rate)) & (g_statistic >= _MIN_EVIDENCE)
        )
        top_terms = significant.orderBy(g_statistic.desc(), "term").limit(_MAX_TERMS)
        return sorted(row.term for row in top_terms.collect())

    return LabelingFunctionSet(
        select_toxic_terms(col("words")),
        select_toxic_terms(array_distinct(transform("words", _stem))),
    )


def _fit_classifier(
    lf_set: LabelingFunctionSet,
    docs: DataFrame,
    weak_labels: DataFrame,
    sample_rows: int,
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on soft labels, or return None if there are none.

    A text with probability p yields two rows: toxic with weight p, and clean with weight 1 - p.
    """
    sampled_labels = broadcast(
        checkpoint(hash_sample(weak_labels, "doc_id", sample_rows))
    )
    n_rows = sampled_labels.count()
    if not n_rows:
        return None
    smoothed_prob = 0.001 + 0.998 * col("chance")
    weighted_labels = posexplode(array(1 - smoothed_prob, smoothed_prob)).alias(
        "label", "weight"
    )
    train_df = lf_set.features(docs.join(sampled_labels, "doc_id", "left_semi")).join(
        sampled_labels, "doc_id"
    )
    n_partitions = n_rows // _ROWS_PER_TASK + 2
    train_df = checkpoint(
        train_df.repartition(n_partitions, "doc_id").sortWithinPartitions("doc_id")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.005, elasticNetParam=0.8, maxIter=40, tol=1e-4
    )
    return estimator.fit(
        train_df.coalesce(n_partitions).select("features", weighted_labels)
    )
