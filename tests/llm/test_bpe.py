"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import os
import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, make_documents_df, random_words
from trendmill.llm import jobs
from trendmill.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from trendmill.runtime import create_small_dataframe

TEXT_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    " ",
    "<|endoftext|>",
    "<|",
    "aa",
    "é",
    "😀",
    "00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()))
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, fragments):
    text = "".join(fragments)
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert vocabulary.decode(ids).to_pylist() == [text]


def test_word_boundaries_match_reference_across_unicode(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    # An apostrophe is grouped with a preceding symbol, but starts a new word after a letter or digit.
    samples = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = [
        "".join(samples[start : start + 256]) for start in range(0, len(samples), 256)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        "a" * 256,
        "a" * 257,
        "=" * 200_000,
        "".join(random_words(0, 20_000)),
    ]
    texts += ["日本語" * 500, " ".join(random_words(1, 250_000)), "twice", "twice"]
    encoded_df = with_token_ids(make_documents_df(spark, texts), vocabulary)
    rows_by_id = collect_by_id(with_decoded_text(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        assert (
            rows_by_id[doc_id].ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert (
            rows_by_id[doc_id].decoded == (text or "")
            and rows_by_id[doc_id].words == "extra"
        )
    assert with_token_ids(make_documents_df(spark, []), vocabulary).count() == 0


def test_decoding_invalid_token_ids_matches_reference(spark, vocabulary, library):
    invalid_ids = [8582, 65, 127, 50256, 99_999]
    ids_df = create_small_dataframe(
        spark, [[invalid_ids], [None], [[None, -1, 64]]], "ids array<int>"
    )
    decoded = [row.decoded for row in with_decoded_text(ids_df, vocabulary).collect()]
    assert decoded == [library.decode(invalid_ids, skip_special_tokens=False), "", "a"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_digests_match_reference(spark, data_dir, library):
    rows_by_id = collect_by_id(jobs.token_round_trip(spark, data_dir))
    for doc in jobs.read_corpus_table(spark, data_dir, "documents").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        assert rows_by_id[doc.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )
