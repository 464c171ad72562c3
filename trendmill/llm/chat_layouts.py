"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages[].role``. The
fingerprint selects one of the declared layouts, which specifies the role and text fields to read.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    isnull,
    lit,
    map_entries,
    md5,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)


class TurnSpec(NamedTuple):
    """Field mapping for a turn, with either a fixed ``role`` or one read from ``role_field``.

    The turn's text is the non-empty values at the ``texts`` paths, joined by blank lines.
    """

    texts: Sequence[str]
    role: str | None = None
    role_field: str | None = None

    def paths(self) -> list[str]:
        """Return the field paths this spec reads."""
        return [*self.texts, *filter(None, [self.role_field])]


class RepeatedTurns(NamedTuple):
    """Turn specs applied to each element of an array field."""

    field: str
    turns: Sequence[TurnSpec]

    def paths(self) -> list[str]:
        """Return the field paths this spec reads."""
        return [
            f"{self.field}[].{path}" for turn in self.turns for path in turn.paths()
        ]


class Layout(NamedTuple):
    """Ordered turn specs for one record schema. Any of the ``optional`` paths may be missing.

    An empty top-level turn is omitted if all of its text paths are optional.
    """

    name: str
    parts: Sequence[TurnSpec | RepeatedTurns]
    optional: Sequence[str] = ()

    def paths(self) -> set[str]:
        """Return all required and optional field paths of this layout."""
        return {path for part in self.parts for path in part.paths()} | set(
            self.optional
        )

    def fingerprints(self) -> list[str]:
        """Return one fingerprint per combination of missing optional fields."""
        return [
            hashlib.md5(
                "\n".join(sorted(self.paths() - set(missing))).encode()
            ).hexdigest()
            for size in range(len(self.optional) + 1)
            for missing in combinations(self.optional, size)
        ]


_SYSTEM_TURN = TurnSpec(["system"], "system")

# Common layouts of published chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        [
            _SYSTEM_TURN,
            RepeatedTurns(
                "messages", [TurnSpec(["content", "content[].text"], role_field="role")]
            ),
        ],
        ["system", "prompt", "messages[].content", "messages[].content[].text"],
    ),
    Layout(
        "speaker_list",
        [
            _SYSTEM_TURN,
            RepeatedTurns("conversations", [TurnSpec(["value"], role_field="from")]),
        ],
        ["system"],
    ),
    Layout(
        "content_parts",
        [RepeatedTurns("contents", [TurnSpec(["parts[].text"], role_field="role")])],
    ),
    Layout(
        "prompt_completion",
        [
            _SYSTEM_TURN,
            TurnSpec(["prompt"], "user"),
            TurnSpec(["completion"], "assistant"),
        ],
        ["system"],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnSpec(["instruction", "input"], "user"),
            TurnSpec(["output"], "assistant"),
        ],
        ["system", "input"],
    ),
    Layout(
        "question_answer",
        [TurnSpec(["context", "question"], "user"), TurnSpec(["answer"], "assistant")],
        ["context"],
    ),
    Layout(
        "exchanges",
        [
            _SYSTEM_TURN,
            RepeatedTurns(
                "dialog.history",
                [TurnSpec(["user"], "user"), TurnSpec(["bot"], "assistant")],
            ),
        ],
        ["system"],
    ),
)

# Maps alternative role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "model": "assistant",
    "bot": "assistant",
}


def with_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    role_aliases: Mapping[str, str] = ROLE_ALIASES,
) -> DataFrame:
    """Parse each JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The fingerprint ignores field order, value types and fields that no layout declares. Null roles
    and texts become empty strings. Records that are null, are invalid JSON, exceed Spark's variant
    size limit or have an unknown fingerprint are kept with a null layout and null turns. Rows are
    converted independently without a shuffle, so duplicates get identical results and empty input
    yields empty output. Existing columns named like the three outputs are replaced; others are
    preserved. Raises ValueError if two layouts share a fingerprint.
    """
    fingerprints = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    ]
    if len(fingerprints) > len(set(fingerprints)):
        raise ValueError("Two layouts have the same fields.")
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    # Stage the parsed record in the output column to avoid needing a temporary column name.
    parsed = col("turns")
    present_paths = array_sort(
        array_intersect(field_paths(parsed, max_depth), lit(known_paths))
    )
    layout_cases = [
        when(col("fingerprint").isin(layout.fingerprints()), layout.name)
        for layout in layouts
    ]
    turn_cases = [
        when(col("layout") == layout.name, _extract_turns(parsed, layout))
        for layout in layouts
    ]

    def normalize_role(turn: Column) -> Column:
        alias_cases = [
            when(turn["role"] == alias, role) for alias, role in role_aliases.items()
        ]
        return turn.withField("role", coalesce(*alias_cases, turn["role"], lit("")))

    return (
        records.withColumn("turns", try_parse_json("record"))
        .withColumn("fingerprint", md5(array_join(present_paths, "\n")))
        .withColumn("layout", coalesce(*layout_cases))
        .withColumn("turns", transform(coalesce(*turn_cases), normalize_role))
    )


def field_paths(value: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, truncated to ``max_depth`` levels."""

    def make_node(path: Column, child: Column) -> Column:
        return struct(path.alias("path"), child.alias("value"))

    def expand_node(parent: Column) -> Column:
        path = parent["path"]
        fields = map_entries(parent["value"].try_cast("map<string, variant>"))
        items = parent["value"].try_cast("array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                items, lambda item: make_node(concat_ws("", path, lit("[]")), item)
            ),
            array(make_node(path, lit(None).cast("variant"))),
        )

    nodes = array(make_node(lit(None).cast("string"), value))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(nodes["path"])


def _extract_turns(record: Column, layout: Layout) -> Column:
    def extract_part(part: TurnSpec | RepeatedTurns) -> Column:
        if isinstance(part, RepeatedTurns):
            return _flat_map_items(
                record,
                part.field,
                lambda item: array(*(_extract_turn(item, spec) for spec in part.turns)),
            )
        turns = array(_extract_turn(record, part))
        if set(part.texts) <= set(layout.optional):
            return F.filter(turns, lambda turn: turn["text"] != "")
        return turns

    return concat(*map(extract_part, layout.parts))


def _flat_map_items(
    value: Column, field: str, func: Callable[[Column], Column]
) -> Column:
    items = try_variant_get(value, f"$.{field}", "array<variant>")
    return coalesce(flatten(transform(items, func)), array())


def _extract_turn(value: Column, spec: TurnSpec) -> Column:
    role = lit(spec.role)
    if spec.role_field:
        role = try_variant_get(value, f"$.{spec.role_field}", "string")
    texts = concat(*(_extract_texts(value, path) for path in spec.texts))
    text = array_join(array_remove(texts, ""), "\n\n")
    return struct(role.alias("role"), text.alias("text"))


def _extract_texts(value: Column, path: str) -> Column:
    field, array_separator, subpath = path.partition("[].")
    if array_separator:
        return _flat_map_items(value, field, lambda item: _extract_texts(item, subpath))
    is_not_array = isnull(try_variant_get(value, f"$.{path}", "array<variant>"))
    return array(when(is_not_array, try_variant_get(value, f"$.{path}", "string")))
