"""Tests for license notice detection against brute-force edit distance and reference SQL."""

from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import assert_matches_sql, collect_by_id, make_documents_df
from trendmill.llm import jobs, jobs_sql
from trendmill.llm.licenses import NoticeScanner, with_license_notices

PHRASE = "general public license"
SCANNER = NoticeScanner({PHRASE: "gpl"}, characters_per_edit=8)
EDITS = st.tuples(st.integers(0, 22), st.integers(0, 1), st.text("elx ", max_size=1))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@settings(deadline=None, max_examples=500)
@given(st.lists(EDITS, max_size=4))
def test_detects_notice_iff_within_max_edit_distance(edits):
    edited_phrase = PHRASE
    for position, num_deleted, inserted in edits:
        edited_phrase = (
            edited_phrase[:position]
            + inserted
            + edited_phrase[position + num_deleted :]
        )
    words = f"see the {edited_phrase} for more".split()
    ngrams = [" ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)]
    min_distance = min(edit_distance(ngram, PHRASE) for ngram in ngrams)
    _, notices = SCANNER.scan(" ".join(words))
    assert [notice[-1] for notice in notices] == (
        [min_distance] if min_distance <= 2 else []
    )


def test_span_offsets_refer_to_original_text(spark):
    # The misspelling is intentional test data.
    text = "😀 © MIT--License.\n * Apache\n * Licence; submit license, MIT licenses, bit license"
    notices = with_license_notices(make_documents_df(spark, [text])).first().notices
    assert [
        (notice.label, notice.word, text[notice.start : notice.end], notice.edits)
        for notice in notices
    ] == [
        ("mit", 2, "MIT--License", 0),
        ("apache", 4, "Apache\n * Licence", 1),
    ]


def test_handles_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        "...",
        "mit license " * 20_000,
        "word " * 500_000 + "Apache License",
    ]
    rows_by_id = collect_by_id(with_license_notices(make_documents_df(spark, texts)))
    assert [rows_by_id[n].n_words for n in range(5)] == [0, 0, 0, 40_000, 500_002]
    assert [len(rows_by_id[n].notices) for n in range(5)] == [0, 0, 0, 20_000, 1]
    assert with_license_notices(make_documents_df(spark, [])).count() == 0
    duplicate_rows = with_license_notices(
        make_documents_df(spark, ["BSD license"] * 2, [None, None])
    ).collect()
    assert (
        duplicate_rows[0] == duplicate_rows[1]
        and duplicate_rows[0].notices[0].label == "bsd"
    )


def test_job_matches_sql_and_adds_labels(spark, data_dir):
    result_df = jobs.license_labels(spark, data_dir)
    assert_matches_sql(result_df, jobs_sql.PLAIN_LICENSE_NAMES, data_dir)
    rows = result_df.filter("labels != ''").collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)
    assert all(0 < row.score <= 1 for row in rows)
