"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import collect_by_id, make_documents_df, random_words
from trendmill.llm import jobs
from trendmill.llm.language import (
    fit_language_model,
    filter_by_language,
    viterbi,
    with_languages,
)
from trendmill.runtime import create_small_dataframe

ALPHABETS = {"aa": "abcdefgh", "bb": "ghilmnop", "cc": "opqrstuv", "ru": "абвгдежз"}


def random_text(language, num_words, seed=0):
    return " ".join(random_words(seed, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(language, 2000, seed), language)
        for language in ALPHABETS
        for seed in (8, 9)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("text without a label", None)]
    return fit_language_model(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def test_viterbi_matches_brute_force_for_each_sequence():
    lengths = np.array([3, 0, 6, 1, 6, 4, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    split_indices = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, 0.7), split_indices)

    def score_path(emissions, path):
        return sum(map(np.take, emissions, path)) - 0.7 * sum(
            a != b for a, b in pairwise(path)
        )

    for emissions, path in zip(np.split(scores, split_indices), paths, strict=True):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)


def test_spans_split_on_language_and_script_changes_but_not_loanwords(spark, model):
    aa_text = random_text("aa", 40)
    bb_text = random_text("bb", 15)
    ru_text = random_text("ru", 1)
    texts = [
        f"😀 {aa_text}. {bb_text}, {ru_text}!",
        f"{aa_text} {random_text('cc', 1)} 漢字 {aa_text}".upper(),
    ]
    mixed_row, loanword_row = collect_by_id(
        with_languages(make_documents_df(spark, texts), model)
    ).values()
    spans = [(texts[0][span.start : span.end], span.lang) for span in mixed_row.spans]
    assert spans == [(aa_text, "aa"), (bb_text, "bb"), (ru_text, "ru")]
    assert mixed_row.lang_pred == "aa" and 0.6 < mixed_row.score < 0.8
    assert [span.lang for span in loanword_row.spans] == [
        "aa"
    ] and loanword_row.score == pytest.approx(1)


def test_handles_edge_case_texts(spark, model):
    texts = [None, "", "12 ... ́", "漢字", random_text("bb", 100_000), "漢字"]
    rows_by_id = collect_by_id(with_languages(make_documents_df(spark, texts), model))
    assert model.languages == ["aa", "bb", "cc", "ru"]
    assert [rows_by_id[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "aa",
    ]
    assert [rows_by_id[n].score for n in range(6)] == pytest.approx(
        [0, 0, 0, 0.25, 1, 0.25]
    )
    assert rows_by_id[0].spans == [] and rows_by_id[0]["a.b"] == "extra"


def test_filter_drops_non_alphabetic_ambiguous_and_excluded_language_texts(
    spark, model
):
    multilingual_text = " ".join(random_text(language, 50) for language in ALPHABETS)
    docs = make_documents_df(
        spark,
        [random_text("aa", 3), random_text("bb", 30), None, "42", multilingual_text],
    )
    assert filter_by_language(docs, model).collect() == docs.limit(2).collect()
    assert list(collect_by_id(filter_by_language(docs, model, ["bb"]))) == [1]


def test_handles_empty_input_for_training_and_prediction(spark, model):
    empty_df = create_small_dataframe(spark, [], "text string, lang string")
    assert with_languages(empty_df, model).count() == 0
    empty_model = fit_language_model(empty_df)
    assert (
        with_languages(make_documents_df(spark, ["abc"]), empty_model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    labels_df = jobs.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        jobs.language_spans(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
