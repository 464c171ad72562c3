"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed
unchanged. A single Aho-Corasick pass finds all seeds in a text, and only the windows around them
are verified with the regex library's fuzzy matching.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from trendmill.llm.batches import with_computed_columns

# The plain names of the three most common licences, mapped to their labels.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The default notice phrases, mapped to their labels.
NOTICES = BASE_NOTICES | {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache": "apache",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

# Allow one edit per this many characters, so that short licence names cannot match each other.
CHARACTERS_PER_EDIT = 14

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_NOTICES_TYPE = (
    "array<struct<label: string, phrase: string, word: bigint, start: bigint, end: bigint,"
    " edits: int>>"
)


def with_license_notices(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    characters_per_edit: int = CHARACTERS_PER_EDIT,
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in the full ``text``, sorted by position and phrase.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Matches cover whole words, and separators between words are normalized to one space. Each match
    has a ``label``, ``phrase``, zero-based index of its first ``word``, ``start`` and ``end`` in
    code points, and number of ``edits``. Every exact match is reported. Among overlapping fuzzy
    matches, the one with the fewest edits is kept, with ties going to the earliest.

    A null or empty text has no words and no notices. Rows are processed independently, so
    duplicates get the same result and empty input produces empty output. Existing columns with
    the two output names are replaced; all others are preserved.
    """
    scanner = NoticeScanner(notices, characters_per_edit)
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_TYPE))

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        word_counts, matches = zip(
            *map(scanner.scan, texts.fill_null("").to_pylist()), strict=True
        )
        return [pa.array(word_counts, pa.int64()), pa.array(matches, arrow_type)]

    return with_computed_columns(
        docs, "text", scan_batch, f"n_words bigint, notices {_NOTICES_TYPE}"
    )


class NoticeScanner:
    """Finds licence notices in text by exact seed lookup followed by fuzzy regex verification."""

    def __init__(
        self, notices: Mapping[str, str], characters_per_edit: int = CHARACTERS_PER_EDIT
    ):
        self._labels = {
            b" ".join(_tokenize(text)).decode(): label
            for text, label in notices.items()
        }
        if not notices or "" in self._labels or characters_per_edit < 2:
            raise ValueError(
                "Give notices with words, and at least two characters per edit."
            )
        self._patterns, seed_index = {}, defaultdict(list)
        for phrase in self._labels:
            n_seeds = len(phrase) // characters_per_edit + 1
            self._patterns[phrase] = [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(n_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((phrase, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count of ``text`` and the notices found in it."""
        words = _tokenize(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates = {
            (phrase, end_index + 1 - seed_end)
            for end_index, postings in self._seeds.iter(normalized)
            for phrase, seed_end in postings
        }
        matches = {self._verify(normalized, *candidate) for candidate in candidates} - {
            None
        }
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if matches else []
        )
        notices, first_word, prev_start = [], 0, 0
        for start, phrase, end, edits in _deduplicate_matches(matches):
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end) - 1
            span = word_spans[first_word][0], word_spans[last_word][1]
            notices.append((self._labels[phrase], phrase, first_word, *span, edits))
        return len(words), notices

    def _verify(self, normalized: str, phrase: str, start: int) -> tuple | None:
        """Return the match near ``start`` with the fewest edits, bounded by its enclosing spaces."""
        patterns = self._patterns[phrase]
        window = max(start - len(patterns), 0), start + len(phrase) + len(patterns)
        for edits, pattern in enumerate(patterns):
            if match := pattern.search(normalized, *window):
                return match.start(), phrase, match.end() - 1, edits
        return None


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


def _deduplicate_matches(matches: set[tuple]) -> list[tuple]:
    """Deduplicate overlapping matches of each phrase, keeping those with the fewest edits.

    Different seeds can match the same occurrence with different boundaries.
    """
    by_phrase = defaultdict(list)
    for match in sorted(matches):
        start, phrase, _, edits = match
        phrase_matches = by_phrase[phrase]
        *_, last_end, last_edits = phrase_matches[-1] if phrase_matches else (0, 0)
        if start >= last_end or edits == last_edits == 0:
            phrase_matches.append(match)
        elif edits < last_edits:
            phrase_matches[-1] = match
    return sorted(
        match for phrase_matches in by_phrase.values() for match in phrase_matches
    )
