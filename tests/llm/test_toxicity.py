"""Tests for the label model and the toxicity classifier.

The label model is fit on simulated labeling functions; the classifier with and without gold labels.
"""

import numpy as np
import pytest

from tests.llm.support import collect_by_id, make_documents_df, random_words
from trendmill.llm import jobs
from trendmill.llm.label_model import LabelModel
from trendmill.llm.toxicity import PATTERNS, LabelingFunctionSet, fit_toxicity
from trendmill.runtime import create_small_dataframe

pytestmark = pytest.mark.usefixtures("merged_partitions")

# All abusive texts in this file are synthetic test data.
TOXIC_TEXTS = [
    "you are such a pathetic idiot",
    "worthless scum, shut up",
    "stupid trash, you vile moron",
]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    firing_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.02, 0.05, 0.03, 0.2, 0.6]
    )
    fired = (rng.random(firing_rates.shape) < firing_rates).astype(int)
    fired = np.column_stack([fired, fired[:, 3] & (rng.random(len(is_toxic)) < 0.9)])
    lf_labels = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), lf_labels)
    expected_accuracies = [
        (is_toxic[fired[:, lf_index] == 1] == label).mean()
        for lf_index, label in enumerate(lf_labels)
    ]
    assert model.accuracies(lf_labels) == pytest.approx(expected_accuracies, abs=0.05)
    assert model.correlations()[3, 5] > 0.8 and abs(model.correlations()[0, 1]) < 0.1
    assert ((model.posterior(fired) > 0.5) == is_toxic).mean() > 0.95
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]])) < 0.2


def test_weakly_supervised_classifier_scores_edge_case_texts(spark):
    train_texts = [
        " ".join(random_words(n, 30) + [TOXIC_TEXTS[n % 3]] * (n % 7 == 0))
        for n in range(400)
    ]
    model = fit_toxicity(
        make_documents_df(
            spark, [*train_texts, None, "", ""], [*range(400), None, 1, 1]
        )
    )
    test_texts = [
        None,
        "",
        "thanks, a fine day",
        "calm " * 200_000,
        TOXIC_TEXTS[0].upper(),
        TOXIC_TEXTS[2],
    ]
    rows_by_id = collect_by_id(model.score(make_documents_df(spark, test_texts)))
    assert [rows_by_id[n].predicted for n in range(6)] == [0, 0, 0, 0, 1, 1]
    assert 0 < rows_by_id[0].score == rows_by_id[1].score < 0.1
    assert (
        collect_by_id(model.voter_table(spark), "voter")["any_contempt"].accuracy > 0.9
    )


def test_each_pattern_matches_its_examples(spark):
    texts = [
        "you're nothing but",
        "kill yourself",
        "go to hell, get lost",
        "f**k f*ck sh!t b*tch",
    ]
    texts[-1] += " id1ot a$$hole"
    hits = (
        LabelingFunctionSet()
        .count_hits(make_documents_df(spark, texts))
        .select(*PATTERNS)
        .collect()
    )
    assert np.array_equal(hits, np.diag([1, 1, 2, 6]))


def test_hit_threshold_scales_with_length_for_learned_terms_but_not_lexicon_insults(
    spark,
):
    labeling_functions = LabelingFunctionSet(learned_words=["zorg"])
    texts = [
        "calm zorg",
        "zorg calm zorg",
        "calm " * 1000 + "zorg zorg",
        "calm " * 1000 + "idiot",
    ]
    rows_by_id = collect_by_id(
        labeling_functions.count_hits(make_documents_df(spark, texts)).select(
            "doc_id", "votes"
        )
    )
    lf_names = [lf.name for lf in labeling_functions.voters()]
    fired = [
        [name for bit, name in enumerate(lf_names) if rows_by_id[n].votes >> bit & 1]
        for n in range(4)
    ]
    assert fired == [
        ["any_learned_words"],
        ["any_learned_words", "dense_learned_words"],
        ["nothing_abusive"],
        ["any_insult"],
    ]


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    labels_df = create_small_dataframe(
        spark, [(1, None), (None, 1), (2, 0), (2, 1)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity(make_documents_df(spark, []), labels_df)
    assert model.score(make_documents_df(spark, ["text"])).collect() == [(0, 0.0, 0)]


def test_held_out_accuracy(spark, data_dir):
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.92
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.5
