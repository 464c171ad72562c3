"""Regex patterns for detecting PII entities in text, and helpers for parsing their mentions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Barbara Carmen Claudia Elizabeth Emily Emma Jane Jennifer Jessica"
    " Julia Laura Linda Margaret Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Andrew Carlos Charles Daniel David George Hans James John Joseph Juan Klaus"
    " Matthew Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος",
}
# Honorifics. A capitalized word that follows one is treated as a surname.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora господин госпожа"
)


class EntityPattern(NamedTuple):
    """Regex patterns for one entity type.

    ``form`` matches a full mention, and ``after`` holds the lookarounds that must match at its
    start. ``kept_start`` and ``kept_end`` match a non-identifying prefix and suffix to preserve.
    If ``free_layout`` is set, whitespace and punctuation are ignored when comparing entities.
    """

    form: str
    after: str = ""
    kept_start: str = ""
    kept_end: str = ""
    free_layout: bool = False


ALPHANUMERIC = r"[\p{L}\p{N}]"

_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE_PATTERN = "|".join(TITLES.split())
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = "AKIA|gh[pos]_|sk-|xox[bp]-"

# If several entity types match at the same position, the first one listed takes precedence.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        rf"{ALPHANUMERIC}[\p{{L}}\p{{N}}._%+-]{{0,255}}+@"
        rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,9}}\p{{L}}{{2,24}}",
        kept_end=r"\.\p{L}+",
    ),
    "ipv4": EntityPattern(
        rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", after=r"(?=\d)(?<!\d\.)"
    ),
    "national_id": EntityPattern(r"\d{3}-\d{2}-\d{4}", free_layout=True),
    "card": EntityPattern(
        r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        after=r"(?=\d)(?<!\d\.)",
        kept_start=r"\d",
        free_layout=True,
    ),
    "phone": EntityPattern(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:\)?[ -]?\(?\d){7,14}(?!\.\d)",
        after=r"(?=[+(\d])",
        kept_start=r"\+(?:\d{1,3}(?=\D)|\d)",
        free_layout=True,
    ),
    "iban": EntityPattern(
        r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){1,5} ?\d{1,4}", free_layout=True
    ),
    "ipv6": EntityPattern(
        rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}",
        after=rf"(?={_HEX}+:)",
    ),
    "given_name": EntityPattern(_GIVEN_NAME_PATTERN, after=r"(?=\p{Lu}\p{Ll})"),
    "surname": EntityPattern(
        r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?",
        after=rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_GIVEN_NAME_PATTERN}|(?:{_TITLE_PATTERN})\.?) (?:\p{{Lu}}\. )?)",
        # Preserve Russian and Greek surname suffixes, which indicate gender.
        kept_end="[оеё]ва?|ина?|ск(?:ий|ая)|[αεηιουάέήίόύ]{1,2}ς?",
    ),
    "access_key": EntityPattern(
        rf"(?:{_KEY_PREFIX})(?=[\w-]{{0,64}}\d)[\w-]{{16,}}+", kept_start=_KEY_PREFIX
    ),
    "secret": EntityPattern(
        r"(?=[\w+/-]{0,64}\d)[\w+/-]{16,}+",
        after=r"""(?=[\w+/-]{16})(?<=(?i:token|secret|key|password)["']? ?[:=] ?["']?|Bearer )""",
    ),
}

_ANY_ENTITY_PATTERN = "|".join(
    f"{pattern.after}(?:{pattern.form})" for pattern in ENTITY_PATTERNS.values()
)


def mention_pattern(surnames: Column | None = None) -> Column:
    """Build a regex matching any mention, including standalone uses of a text's known ``surnames``."""
    surname_patterns = [] if surnames is None else [surnames]
    alternatives = concat_ws("|", lit(_ANY_ENTITY_PATTERN), *surname_patterns)
    return concat(
        lit(f"(?<!{ALPHANUMERIC})(?:"), alternatives, lit(f")(?!{ALPHANUMERIC})")
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention."""
    cases = [
        when(mention.rlike(f"^(?:{pattern.form})$"), name)
        for name, pattern in ENTITY_PATTERNS.items()
    ]
    return coalesce(*cases)


def with_mention_parts(mentions: DataFrame) -> DataFrame:
    """Split each ``mention`` into ``head``, ``body`` and ``tail``, and add ``kind`` and ``entity``.

    ``entity`` is the normalized body: lowercased and, for ``free_layout`` types, stripped of
    non-alphanumeric characters, so that mentions of the same entity compare equal.
    """

    def dispatch_on_kind(build_expr: Callable[[EntityPattern], Column]) -> Column:
        return coalesce(
            *(
                when(col("kind") == name, build_expr(ENTITY_PATTERNS[name]))
                for name in ENTITY_PATTERNS
            )
        )

    def extract_group(group: int) -> Column:
        return dispatch_on_kind(
            lambda pattern: regexp_extract(
                "mention", f"^({pattern.kept_start})?(.+?)({pattern.kept_end})?$", group
            )
        )

    stripped_body = regexp_replace("body", r"[^\p{L}\p{N}]", "")
    return (
        mentions.withColumn("kind", classify_mention(col("mention")))
        .withColumns(
            {
                "head": extract_group(1),
                "body": extract_group(2),
                "tail": extract_group(3),
            }
        )
        .withColumn(
            "entity",
            lower(
                dispatch_on_kind(
                    lambda pattern: (
                        stripped_body if pattern.free_layout else col("body")
                    )
                )
            ),
        )
    )
