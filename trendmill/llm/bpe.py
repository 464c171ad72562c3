"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each word is stored as two contiguous arrays: the start offsets of its tokens, and the merge rank of
each adjacent token pair. A merge step scans for the lowest rank, removes that token boundary and
recomputes the two adjacent ranks. The step is vectorized across all distinct words with the same
token count.
"""

import hashlib
import heapq
import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from trendmill.llm.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    with_computed_columns,
)

# Pre-tokenization regex that byte-level BPE uses to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Scanning is quadratic in word length, so longer words use an equivalent heap-based merge.
SHORT_WORD_BYTES = 256

_NO_MERGE = np.iinfo(np.uint32).max
_DELETED = -1


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for byte-level BPE. A pair's index in ``pairs`` is its merge rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    spellings: pa.LargeBinaryArray
    specials: Mapping[str, int]
    word_pattern: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, raising ValueError unless it is plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        for token, token_id in vocab.items():
            if token not in special_tokens:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        return cls(
            np.array([vocab[char] for char in char_to_byte], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            special_tokens,
            _build_word_pattern(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_words = regex.compile(self.word_pattern, regex.VERSION1).findall
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_regex = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        words, text_offsets = [], [0]
        for text in texts.fill_null("").to_pylist():
            for i, chunk in enumerate(special_regex.split(text)):
                words += [chunk] if i % 2 else split_words(chunk, concurrent=False)
            text_offsets.append(len(words))
        words = pa.array(words, pa.large_string()).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        data, offsets = flatten_bytes(
            self.spellings.take(pa.array(flat_ids, mask=~in_vocab))
        )
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. ``tokens`` holds, per byte, the id of the token that starts there."""
        data, offsets = flatten_bytes(words)
        tokens = self.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        special_tokens = pa.array(list(self.specials), words.type)
        for i in pc.indices_nonzero(pc.is_in(words, special_tokens)).to_pylist():
            tokens[offsets[i] : offsets[i + 1]] = _DELETED
            tokens[offsets[i]], lengths[i] = self.specials[words[i].as_py()], 1
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(tokens, starts[is_short], lengths[is_short])
        if not is_short.all():
            pair_to_rank = dict(zip(self.pairs.tolist(), count()))
            for start, end in zip(
                starts[~is_short], offsets[1:][~is_short], strict=True
            ):
                tokens[start:end] = self._merge_long(
                    tokens[start:end].tolist(), pair_to_rank
                )
        token_starts = np.flatnonzero(tokens != _DELETED)
        return to_list_array(
            tokens[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, batching words reduced to ``width`` tokens with words of ``width`` bytes."""
        max_width = lengths.max(initial=1)
        bounds, ranks = np.empty((0, max_width), np.int64), np.empty(
            (0, max_width), np.uint32
        )
        for width in range(max_width, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_bounds.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(
                tokens[new_bounds[:, :-1]], tokens[new_bounds[:, 1:]]
            )
            bounds, ranks = np.vstack([bounds, new_bounds]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            rows, merge_pos = np.flatnonzero(can_merge), merge_pos[can_merge]
            tokens[bounds[rows, merge_pos]] = self.merged_ids[min_ranks[rows]]
            tokens[bounds[rows, merge_pos + 1]] = _DELETED
            bounds, ranks = (
                matrix[keep_mask].reshape(-1, width - 1) for matrix in (bounds, ranks)
            )

            ranks[:, -1] = _NO_MERGE
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left, right = (
                    tokens[bounds[rows, pair_pos[rows] + shift]] for shift in (0, 1)
                )
                ranks[rows, pair_pos[rows]] = self._ranks(left, right)

    def _merge_long(
        self, tokens: list[int], pair_to_rank: Mapping[int, int]
    ) -> list[int]:
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] == _DELETED or next_pos[pos] == end:
                return None
            return pair_to_rank.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_rank(pos):
                continue
            deleted_pos = next_pos[pos]
            tokens[pos], tokens[deleted_pos] = int(self.merged_ids[rank]), _DELETED
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return tokens


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``ids``, without truncation, padding or added special tokens.

    Special tokens that appear literally in the text are mapped to their ids. Rank ties merge the
    leftmost pair first. Null or empty text yields an empty list. Rows are encoded independently,
    so duplicates get identical ids and empty input yields empty output. An existing ``ids`` column
    is replaced; other columns are preserved.
    """
    return with_computed_columns(
        docs, "text", lambda texts: [vocabulary.encode(texts)], "ids array<int>"
    )


def with_decoded_text(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, including special tokens.

    A null list decodes to an empty string, null or unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return with_computed_columns(
        rows, "ids", lambda ids: [vocabulary.decode(ids)], "decoded string"
    )


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, ``decoded`` and ``ids_sha256`` (over 32-bit little-endian ids) in one pass."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        packed_ids = ids.values.to_numpy().astype("<u4")
        spans = pairwise(ids.offsets.to_pylist())
        digests = [
            hashlib.sha256(packed_ids[start:end]).hexdigest() for start, end in spans
        ]
        return [ids, pa.array(digests, pa.string()), vocabulary.decode(ids)]

    return with_computed_columns(
        docs, "text", round_trip, "ids array<int>, ids_sha256 string, decoded string"
    )


@cache
def _build_word_pattern() -> str:
    """Restrict WORD_PATTERN to the letters and digits that Arrow also recognizes.

    Arrow and the tokenizers library use the same Unicode version. The regex package uses a newer
    one, and would otherwise match as letters some characters that tokenizers treats as symbols.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pattern = WORD_PATTERN
    char_classes = [
        (r"\p{L}", "a-zA-Z", pc.utf8_is_alpha),
        (r"\p{N}", "0-9", pc.utf8_is_numeric),
    ]
    for char_class, ascii_range, is_recognized in char_classes:
        chars = pa.array(regex.findall(char_class, all_chars))
        excluded = np.array(
            [*map(ord, chars.filter(pc.invert(is_recognized(chars))).to_pylist())]
        )
        if len(excluded):
            runs = np.split(excluded, np.flatnonzero(np.diff(excluded) > 1) + 1)
            ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(
                char_class, f"[{ascii_range}[{char_class}--[{ranges}]]]"
            )
    return pattern


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    fallback_code_points = count(0x100)
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return {
        chr(byte if is_visible[byte] else next(fallback_code_points)): byte
        for byte in range(256)
    }
