"""Render canonical turns as a single training text with a loss mask, and parse them back.

Control tokens inside a text are escaped by inserting a backslash after the opening bracket, in
addition to any backslashes already there. This prevents turn injection, is fully reversible and
leaves all other text unchanged.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

_CONTROL_TOKEN_PATTERN = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters used to format a conversation.

    ``start`` begins the conversation, and ``marked`` maps roles to their turn prefix and suffix.
    Other roles are written by name, using the role prefix, role suffix and turn suffix in
    ``named``. Control tokens are the substrings in angle or square brackets.
    """

    start: str
    marked: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]

    def __post_init__(self):
        prefixes = [prefix for prefix, _ in self.marked.values()] + [self.named[0]]
        delimiters = [*filter(None, prefixes), *self._closers(), self.named[1]]
        if len(set(prefixes)) < len(prefixes) or not all(
            map(_CONTROL_TOKEN_PATTERN.match, delimiters)
        ):
            raise ValueError(
                "Openers must differ, and marks must begin with a control string."
            )

    def escape(self, text: Column) -> Column:
        """The text without any control string in it."""
        return regexp_replace(text, self._bracket_before(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._bracket_before(r"\\++") + r"\\", "$1")

    def segments(self, turns: Column, learn_to_stop: bool = False) -> Column:
        """Render turns as an array of segments, each with its ``text`` and a ``loss`` mask flag."""

        def make_segment(text: Column, loss: Column | bool = False) -> Column:
            return struct(text.alias("text"), lit(loss).alias("loss"))

        def render_turn(turn: Column) -> Column:
            role, text = (coalesce(turn[field], lit("")) for field in ("role", "text"))
            role_prefix, role_suffix, turn_suffix = map(lit, self.named)
            delimiters = coalesce(
                *(
                    when(role == name, lit(list(pair)))
                    for name, pair in self.marked.items()
                ),
                array(concat(role_prefix, self.escape(role), role_suffix), turn_suffix),
            )
            is_assistant = role == "assistant"
            end_segment = make_segment(delimiters[1], is_assistant & lit(learn_to_stop))
            return array(
                make_segment(delimiters[0]),
                make_segment(self.escape(text), is_assistant),
                end_segment,
            )

        return concat(
            array(make_segment(lit(self.start))), flatten(transform(turns, render_turn))
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into turns, unescaping their roles and texts."""

        def make_turn(role: Column, text: Column) -> Column:
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            role_prefix, role_suffix, _ = self.named
            role_and_text = split(
                substr(raw_turn, lit(len(role_prefix) + 1)),
                _quote_regex(role_suffix),
                2,
            )
            turn_by_prefix = {
                role_prefix: make_turn(
                    self.unescape(role_and_text[0]), get(role_and_text, 1)
                )
            }
            for role, (prefix, _) in self.marked.items():
                turn_by_prefix[prefix] = make_turn(
                    lit(role), substr(raw_turn, lit(len(prefix) + 1))
                )
            prefixes = sorted(turn_by_prefix, key=len, reverse=True)
            return coalesce(
                *(
                    when(raw_turn.startswith(prefix), turn_by_prefix[prefix])
                    for prefix in prefixes
                )
            )

        body = substr(formatted, lit(len(self.start) + 1))
        suffix_pattern = "|".join(map(_quote_regex, self._closers()))
        return transform(
            regexp_extract_all(body, lit(rf"(?s)\G(.*?)(?:{suffix_pattern})"), 1),
            parse_turn,
        )

    def read_learned_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments that contribute to the loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment["text"])), ""
        )

    def _closers(self) -> list[str]:
        return [suffix for _, suffix in self.marked.values()] + [self.named[2]]

    def _bracket_before(self, backslash_pattern: str) -> str:
        delimiters = [
            self.start,
            *self.named,
            *(delimiter for pair in self.marked.values() for delimiter in pair),
        ]
        control_tokens = sorted(
            set(_CONTROL_TOKEN_PATTERN.findall(" ".join(delimiters)))
        )
        patterns = [
            rf"(?<=\{token[0]}){backslash_pattern}{_quote_regex(token[1:])}"
            for token in control_tokens
        ]
        return rf"([<\[])(?={'|'.join(patterns)})"


# Wraps instructions in bracketed tags and ends each assistant response with the EOS token.
INSTRUCTION_TEMPLATE = ChatTemplate(
    "<s>",
    {
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    ("[ROLE]", "[/ROLE]", "[/TURN]"),
)
# Starts every turn with a role header.
HEADER_TEMPLATE = ChatTemplate(
    "<|begin_of_text|>",
    {},
    ("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
)


def with_formatted_text(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render ``turns`` as ``formatted`` training text and add its ``segments`` with the loss mask.

    The loss applies to assistant texts, and also to their turn suffixes if ``learn_to_stop`` is
    set. Roles, turn order and text length are unrestricted. Null roles and texts are treated as
    empty strings, and null ``turns`` yields null outputs. Rows are rendered independently, so
    duplicates get identical results and empty input yields empty output. Existing columns named
    like the two outputs are replaced; others are preserved.
    """
    segmented_df = conversations.withColumn(
        "segments", template.segments(col("turns"), learn_to_stop)
    )
    return segmented_df.withColumn("formatted", array_join("segments.text", ""))


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
