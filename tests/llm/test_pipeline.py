"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, random_words, with_conflicting_columns
from trendmill.llm.bpe import with_decoded_text
from trendmill.llm.jobs import load_default_vocabulary
from trendmill.runtime import create_small_dataframe

pytestmark = pytest.mark.usefixtures("merged_partitions")


def write_corpus(spark, data_dir, texts, benchmark_texts):
    records = [
        (n, text, "en" if n else None, len(text or "")) for n, text in enumerate(texts)
    ]
    schema = "doc_id bigint, text string, lang string, n_chars bigint"
    docs = with_conflicting_columns(create_small_dataframe(spark, records, schema))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_applies_all_stages(spark, tmp_path):
    clean_text, duplicate_text, benchmark_text, pii_prefix = (
        " ".join(random_words(seed, 80)) for seed in range(4)
    )
    # The email address is synthetic.
    texts = [
        clean_text,
        duplicate_text,
        duplicate_text,
        f"{duplicate_text} more",
        f"quiz: {benchmark_text}",
        f"{pii_prefix} jo@example.org",
    ]
    docs = write_corpus(spark, tmp_path, [*texts, None, "", "1234"], [benchmark_text])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_per_stage = [sorted(collect_by_id(df)) for df in stage_dfs]
    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 5],
        [0, 1, 5],
        [0, 1, 5],
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert collect_by_id(stage_dfs[3])[0] == collect_by_id(docs)[0]
    rows_by_id = collect_by_id(with_decoded_text(tokens_df, load_default_vocabulary()))
    assert rows_by_id[0].decoded == clean_text
    assert (
        rows_by_id[5].decoded.startswith(pii_prefix)
        and "jo@example" not in rows_by_id[5].decoded
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
