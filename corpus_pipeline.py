"""Corpus pipeline: filter by language, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns, including extra ones. Empty input produces
empty output at every stage. See ``trendmill.llm`` for each operator's other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from trendmill.llm.decontamination import drop_contaminated
from trendmill.llm.jaccard import drop_near_duplicates
from trendmill.llm.jobs import (
    load_default_vocabulary,
    read_corpus_table,
    get_surrogate_key,
    tokenize,
)
from trendmill.llm.language import fit_language_model, filter_by_language
from trendmill.llm.surrogates import with_surrogates
from trendmill.sources.results import ResultStore


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mainly in one corpus language.

    The language model is trained on documents with a ``lang`` label. If there are no labels, only
    null texts and texts without letters are dropped. Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster of exact and near duplicates, and all texts with no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Null, empty and PII-free texts are unchanged.
    """
    other_columns = docs.drop("text").columns
    packed_df = docs.select(
        "text", struct(*(docs[f"`{name}`"] for name in other_columns)).alias("others")
    )
    masked_df = with_surrogates(packed_df, get_surrogate_key(spark))
    columns = {name: col("others")[name] for name in other_columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        masked_length = length("text").cast(docs.schema["n_chars"].dataType)
        has_pii = col("n_entities") > 0
        columns["n_chars"] = when(has_pii, masked_length).otherwise(columns["n_chars"])
    return masked_df.select(*(columns[name].alias(name) for name in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, their count and digest, and the digest of the decoded text.

    Null text is treated as an empty string.
    """
    return tokenize(docs, load_default_vocabulary())


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output and reading it back."""
    result_store = ResultStore(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = result_store.save(name, stage(spark, docs, sf_dir))
    return docs
