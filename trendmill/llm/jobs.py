"""End-to-end corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from trendmill.llm.bpe import Vocabulary, with_round_trip
from trendmill.llm.decontamination import contamination_report
from trendmill.llm.jaccard import JaccardJoin
from trendmill.llm.language import fit_language_model, with_languages
from trendmill.llm.licenses import BASE_NOTICES, with_license_notices
from trendmill.llm.neighbours import PermutationIndex
from trendmill.llm.surrogates import with_surrogates
from trendmill.llm.toxicity import fit_toxicity

log = logging.getLogger(__name__)

SURROGATE_SECRET_CONF = "spark.trendmill.surrogate.secret"
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured surrogate secret, or warn and fall back to a public trial key."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses at the originals.",
            SURROGATE_SECRET_CONF,
        )
    return key or "public trial key"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with realistic surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, get_surrogate_key(spark))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each id divisible by ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex(embeddings).search(
        embeddings.filter(col("vec_id") % query_stride == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    held_out = _assign_fold(4) == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and spans, with a third of them held out of training."""
    held_out = _assign_fold(3) == 1
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = with_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, including its positions and the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both forms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize(docs, load_default_vocabulary()).drop("ids")


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``ids``."""
    return with_round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by its licence notices, and count exact matches of ``BASE_NOTICES``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin(*BASE_NOTICES) & (notice["edits"] == 0),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return (with_license_notices(docs).withColumn("base", base_matches)).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("notices.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _join_distinct_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")
