"""Language identification for mixed-language text.

A word's candidate languages are limited to those written in its script. A character n-gram model
scores the word in each candidate, and Viterbi decoding with a language-switch penalty turns the
word scores into spans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trendmill.llm.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_batches,
    with_computed_columns,
)

UNDETERMINED = "und"

# Unicode ranges of the main scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# A language is a candidate for any script used by at least this fraction of its training words.
MIN_SCRIPT_SHARE = 0.05

# Both are log-likelihoods. Per-word evidence is capped below the penalty so that a single word,
# such as a name, cannot trigger a language switch.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 6.0

# Texts scoring below this threshold have no clearly dominant language.
MIN_SCORE = 0.4

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_SPACE = 0x20
# Size limit for each decoded slice, in text bytes times number of languages.
_SLICE_CELLS = 4 << 20

_OUTPUT_FIELDS = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


class _TokenizedTexts(NamedTuple):
    """The dictionary-encoded words (single-script letter runs) of a batch of texts."""

    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    spelling_scripts: np.ndarray
    spelling_offsets: np.ndarray
    grams: list[np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Each language's n-gram bucket log-probabilities and the scripts it is written in."""

    languages: Sequence[str]
    gram_scores: np.ndarray
    written_in: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit an n-gram model on every ``text`` that has a ``lang`` and at least one letter.

    Rows are not deduplicated. N-grams are hashed into a fixed number of buckets per language, so
    the data collected to the driver does not grow with the corpus. Raises ``ValueError`` if there
    are more than ``max_languages`` distinct labels.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, scripts=_build_script_table()),
        "lang string, bucket bigint, n double",
    )
    table = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((_NUM_BUCKETS + _NUM_SCRIPTS, len(languages)), np.float32)
    counts[table["bucket"].to_numpy(), lang_indices] = table["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [_NUM_BUCKETS])
    )
    return LanguageModel(
        languages,
        np.log(ngram_freqs + 0.05 / _NUM_BUCKETS),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def with_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and language ``spans`` columns, computed over the full ``text``.

    Spans are zero-based, end-exclusive code point ranges. ``lang_pred`` is the language with the
    most letters, with ties broken alphabetically. ``score`` is its fraction of the letters times
    its probability on those words. Null texts, texts without letters, and all texts if the model
    has no languages, get ``und``, a score of 0 and no spans. Rows are processed independently, so
    duplicates get the same result and empty input produces empty output. Existing columns with
    the three output names are replaced; all others are preserved.
    """
    predict = partial(
        _predict_languages,
        model=model,
        scripts=_build_script_table(),
        penalty=switch_penalty,
    )
    return with_computed_columns(
        docs,
        "text",
        predict,
        _OUTPUT_FIELDS,
        _SLICE_CELLS // max(len(model.languages), 4),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages``, by default all the model's languages.

    Rows that :func:`with_languages` labels ``und`` or scores below ``min_score`` are dropped. The
    remaining rows are returned unchanged.
    """
    temp_names = [
        "text" if name == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    is_target_lang = col("lang_pred").isin(list(languages or model.languages))
    is_accepted = (
        is_target_lang
        & (col("lang_pred") != UNDETERMINED)
        & (col("score") >= min_score)
    )
    filtered = with_languages(docs.toDF(*temp_names), model).filter(is_accepted)
    return filtered.select(temp_names).toDF(*docs.columns)


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to a script id; 0 unless it is a letter or a listed script's mark."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint8)
    for run in regex.finditer(r"\p{L}+", characters):
        table[run.start() : run.end()] = _NUM_SCRIPTS - 1
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            for run in regex.finditer(
                r"[\p{L}\p{M}]+", characters, pos=first, endpos=last + 1
            ):
                table[run.start() : run.end()] = script_id
    return table


def _tokenize_texts(texts: pa.Array, scripts: np.ndarray) -> _TokenizedTexts:
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    script_ids = scripts[code_points]
    boundaries = np.concatenate(
        [[0], np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1]
    )
    buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
    is_word = script_ids[boundaries[:-1]] > 0
    runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    words = runs.filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased]) + 1
    words_per_text = np.diff(np.searchsorted(starts, text_starts))
    base_offsets = np.repeat(text_starts[:-1], words_per_text)
    letters, offsets = flatten_bytes(words.dictionary)
    letters = letters.view(np.uint32)
    offsets = offsets // 4
    return _TokenizedTexts(
        words_per_text,
        starts - base_offsets,
        ends - base_offsets,
        words.indices.to_numpy(),
        scripts[letters[offsets[:-1]]],
        offsets + np.arange(len(offsets)),
        _hash_ngrams(np.insert(letters, offsets[1:], _SPACE)),
    )


def _hash_ngrams(code_points: np.ndarray) -> list[np.ndarray]:
    """Hash the n-gram ending at each character of space-terminated words, for each n-gram length."""
    is_word_start = np.roll(code_points, 1) == _SPACE
    context, buckets = np.zeros_like(code_points), []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (context + code_points) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
        context = np.roll(hashes ^ buckets[-1], 1)
        context[is_word_start] = length << 24
    return buckets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPTS))
    for batch in slice_batches(batches, 0):
        for language in batch["lang"].unique():
            words = _tokenize_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), scripts
            )
            word_counts = np.bincount(words.spelling)
            lang_counts = counts[language.as_py()]
            weights = np.repeat(
                word_counts.astype(float), np.diff(words.spelling_offsets)
            )
            for buckets in words.grams:
                lang_counts[:_NUM_BUCKETS] += np.bincount(
                    buckets, weights, _NUM_BUCKETS
                )
            lang_counts[_NUM_BUCKETS:] += np.bincount(
                words.spelling_scripts, word_counts, _NUM_SCRIPTS
            )
    for language, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        columns = {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "n": lang_counts[nonzero],
        }
        yield pa.record_batch(columns)


def _score_distinct_words(words: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Score each distinct word per language, at most 0. Words in unknown scripts score 0 for all."""
    char_scores = sum(
        model.gram_scores.take(buckets, axis=0) for buckets in words.grams
    )
    scores = (
        np.add.reduceat(char_scores, words.spelling_offsets[:-1]) / _MAX_NGRAM_LENGTH
    )
    is_known_script = model.written_in.any(axis=1, keepdims=True)
    script_mask = np.where(is_known_script & ~model.written_in, -np.inf, 0)[
        words.spelling_scripts
    ]
    scores = scores * is_known_script[words.spelling_scripts] + script_mask
    return (
        np.maximum(scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE)
        + script_mask
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each row of ``scores``, a concatenation of sequences of ``lengths``.

    Sequences are decoded as a batch, longest first, so each time step is a contiguous block of rows.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_step = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    step_offsets = lengths_to_offsets(np.bincount(time_step))
    packed_indices = step_offsets[time_step] + np.repeat(length_rank, lengths)
    trellis = np.empty_like(scores)
    trellis[packed_indices] = scores
    step_offsets = step_offsets.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:], strict=False
        )
    ]
    for prev, curr in transitions:
        prev_scores = trellis[prev]
        trellis[curr] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - penalty
        )
    path = trellis.argmax(axis=1)
    rows = np.arange(len(trellis))
    within_penalty = trellis >= trellis[rows, path][:, None] - penalty
    for prev, curr in reversed(transitions):
        np.copyto(path[prev], path[curr], where=within_penalty[rows[prev], path[curr]])
    return path[packed_indices]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, scripts: np.ndarray, penalty: float
) -> list[pa.Array]:
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    n_texts = len(texts)
    n_languages = len(model.languages)
    words = _tokenize_texts(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), scripts
    )
    if not n_languages or not len(words.starts):
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
        )
        spans = pa.array([[]] * n_texts, pa.list_(span_type))
        return [pa.repeat(UNDETERMINED, n_texts), pa.repeat(0.0, n_texts), spans]
    scores = _score_distinct_words(words, model).take(words.spelling, axis=0)
    path = viterbi(scores, words.per_text, penalty)

    text_indices = np.repeat(np.arange(n_texts), words.per_text)
    first_words = np.flatnonzero(np.diff(text_indices * n_languages + path, prepend=-1))
    last_words = np.append(first_words[1:], len(path)) - 1
    text_indices = text_indices[first_words]
    span_langs = path[first_words]
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words], words.ends[last_words], labels.take(span_langs)],
        ["start", "end", "lang"],
    )

    letter_counts, log_likelihoods = np.zeros((2, n_texts, n_languages))
    np.add.at(
        letter_counts,
        (text_indices, span_langs),
        np.add.reduceat(words.ends - words.starts, first_words),
    )
    dominant_lang = letter_counts.argmax(axis=1)
    is_dominant = span_langs == dominant_lang[text_indices]
    np.add.at(
        log_likelihoods,
        text_indices[is_dominant],
        np.add.reduceat(scores, first_words)[is_dominant],
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    letter_share = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)
    return [
        labels.take(np.where(words.per_text > 0, dominant_lang, n_languages)),
        pa.array(
            letter_share
            * likelihoods[np.arange(n_texts), dominant_lang]
            / likelihoods.sum(axis=1)
        ),
        to_list_array(
            spans, lengths_to_offsets(np.bincount(text_indices, minlength=n_texts))
        ),
    ]
