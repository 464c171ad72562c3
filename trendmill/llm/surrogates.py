"""Pseudonymize personal data (PII) with keyed, format-preserving surrogates.

Each distinct entity in the corpus gets a surrogate of the same kind, script and format, derived
from a keyed hash. A surrogate that collides with a real entity or another entity's surrogate is
regenerated. The mapping is therefore consistent across documents and one-to-one.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    floor,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    rlike,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from trendmill.llm.entities import (
    GIVEN_NAMES,
    ALPHANUMERIC,
    classify_mention,
    mention_pattern,
    with_mention_parts,
)
from trendmill.llm.spread import salted_join
from trendmill.runtime import materialize

# Consonants and vowels used to generate surrogates. Unlisted scripts fall back to Latin.
SCRIPT_ALPHABETS = {
    "Cyrillic": ("бгдзлмпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτ", "αειου"),
    "Arabic": ("بتجحدرسعفقكلمنه", "اوي"),
    "Hebrew": ("בגדזחטכלמנספקרשת", "אוי"),
    "Han": ("王李张刘陈杨黄赵周吴", "明华文平安"),
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
}

# After this many collisions a format is considered saturated, and surrogates grow by a character.
_ATTEMPTS_PER_LENGTH = 6

_ENTITY_KEY_COLUMNS = ["kind", "entity"]


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout ``text`` with surrogates, and add ``n_entities`` and ``entity_kinds``.

    Separators, letter case, country codes, card networks, top-level domains and the gender of
    names are preserved. A card number keeps its checksum, and an IBAN gets a valid one. Once a
    surname is detected in a text, its standalone occurrences in that text are replaced too. No
    original value is returned. The same key gives the same surrogates across corpora, except for
    the rare ones regenerated after a collision. When two entities collide, the one that sorts first
    keeps the surrogate. Note that query plans expose the key.

    Texts without PII, including null and empty ones, are returned unchanged without a shuffle. No
    id column is required, and duplicate rows are kept and get identical output. Empty input gives
    empty output. Other columns are preserved, unless they share a name with the two new columns.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    docs = docs.drop("n_entities", "entity_kinds")
    temp_names = [
        "text" if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    renamed_df = docs.toDF(*temp_names)
    has_mention = coalesce(rlike("text", mention_pattern()), lit(False))

    matches = array_distinct(regexp_extract_all("text", mention_pattern(), 0))
    surnames = F.filter(matches, lambda mention: classify_mention(mention) == "surname")
    pii_df = materialize(
        renamed_df.filter(has_mention).withColumns(
            {"row": monotonically_increasing_id(), "surnames": surnames}
        )
    )
    pattern = mention_pattern(col("surnames"))
    mentions = posexplode(regexp_extract_all("text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = materialize(with_mention_parts(pii_df.select("row", mentions)))

    changes = sort_array(collect_list(struct("place", "kind", "replacement")))
    changes = (
        _build_replacements(mentions, key).groupBy("row").agg(changes.alias("changes"))
    )
    rewritten_df = pii_df.join(changes, "row").withColumn(
        "text", _interleave(split("text", pattern), col("changes.replacement"))
    )
    kinds = array_join(array_sort(array_distinct("changes.kind")), ",")
    unchanged_df = renamed_df.filter(~has_mention).select(*temp_names, lit(0), lit(""))
    result_df = unchanged_df.union(
        rewritten_df.select(*temp_names, size("changes"), kinds)
    )
    return result_df.toDF(*docs.columns, "n_entities", "entity_kinds")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``entity``.

    Within a kind, surrogates are unique and never equal a real entity.
    """
    pending = materialize(entities.select(_ENTITY_KEY_COLUMNS).distinct())
    reserved = pending.toDF("kind", "surrogate")
    assigned = []
    for attempt in count():
        seed = _hmac_sha256(key, concat_ws(":", "kind", lit(attempt), "entity"))
        candidates = (
            pending.withColumn("seed", seed)
            .transform(_with_candidate_surrogate, attempt // _ATTEMPTS_PER_LENGTH)
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned.append(
            materialize(candidates.join(reserved, reserved.columns, "left_anti"))
        )
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEY_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select(reserved.columns))


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Build each mention's ``replacement``: its entity's surrogate, formatted like the mention."""
    kind = col("kind")
    surrogate = col("surrogate")
    generated_df = mentions.filter(kind != "given_name")
    generated_df = salted_join(
        generated_df, assign_surrogates(generated_df, key), _ENTITY_KEY_COLUMNS
    )
    cased_chars = zip_with(
        regexp_extract_all("body", lit(ALPHANUMERIC), 0),
        regexp_extract_all(surrogate, lit(ALPHANUMERIC), 0),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    body = (
        when(kind == "surname", initcap(surrogate))
        .when(kind == "ipv4", surrogate)
        .otherwise(_interleave(split("body", ALPHANUMERIC), cased_chars))
    )
    replacement = concat("head", body, "tail").alias("replacement")
    generated_df = generated_df.select("row", "place", "kind", replacement)
    given_names_df = mentions.filter(kind == "given_name")
    return generated_df.union(
        given_names_df.select(
            "row", "place", "kind", _given_name_map(key)[col("mention")]
        )
    )


def _given_name_map(key: str) -> Column:
    """Map each name to the next in a keyed cycle per script and gender, avoiding collisions."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        pairs += [f"{cycle[i - 1]}:{name}" for i, name in enumerate(cycle)]
    return str_to_map(lit(",".join(pairs)))


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute HMAC-SHA-256 of ``message``, using the SHA-256 digest of ``key`` as the HMAC key."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _with_candidate_surrogate(entities: DataFrame, extra: int) -> DataFrame:
    """Add a candidate ``surrogate`` generated from ``seed``, lengthened by ``extra`` characters."""
    kind = col("kind")
    entity = col("entity")
    scrambled = col("scrambled")
    entities = entities.withColumn("is_hex", entity.rlike("^[0-9a-f:-]+$"))
    template_chars = split(concat(entity, lit("0" * extra)), "")
    scrambled_chars = when(
        col("is_hex"), transform(template_chars, _surrogate_hex_char)
    ).otherwise(transform(template_chars, _surrogate_char))
    surrogate = (
        when(kind == "surname", _surrogate_surname(entity, extra))
        .when(kind == "ipv4", _surrogate_ipv4(entity, extra))
        .when(kind == "card", _match_luhn_checksum(entity, scrambled))
        .when(
            kind == "iban", _build_iban(left(entity, lit(2)), substr(scrambled, lit(5)))
        )
        .otherwise(scrambled)
    )
    entities = entities.withColumn("scrambled", array_join(scrambled_chars, ""))
    return entities.withColumn("surrogate", surrogate)


def _draw(place: Column, n_choices: Column) -> Column:
    return pmod(xxhash64("seed", place), n_choices).cast("int")


def _pick_char(alphabet: Column, place: Column) -> Column:
    return substr(alphabet, _draw(place, length(alphabet)) + 1, lit(1))


def _alphabet_for(text: Column) -> Column:
    cases = [
        when(text.rlike(rf"\p{{Is{name}}}"), lit(list(SCRIPT_ALPHABETS[name])))
        for name in SCRIPT_ALPHABETS
    ]
    return coalesce(*cases, lit(list(SCRIPT_ALPHABETS["Latin"])))


def _same_class_char(old: Column, place: Column, letters: Column) -> Column:
    digits = lit("0123456789")
    alphabet = when(old.rlike(r"\p{N}"), digits).when(old.rlike(r"\p{L}"), letters)
    return _pick_char(alphabet.otherwise(old), place)


def _surrogate_char(old: Column, place: Column) -> Column:
    return _same_class_char(old, place, _alphabet_for(old)[place % 2])


def _surrogate_hex_char(old: Column, place: Column) -> Column:
    return _same_class_char(old, place, lit("abcdef"))


def _surrogate_surname(stem: Column, extra: int) -> Column:
    """Alternate consonants and vowels, ending on a consonant so that any gender suffix fits."""
    last_index = 2 * (greatest(floor(length(stem) / 2), lit(2)) + extra).cast("int")
    letters = _alphabet_for(left(stem, lit(1)))
    chars = transform(
        sequence(lit(0), last_index), lambda i: _pick_char(letters[i % 2], i)
    )
    return array_join(chars, "")


def _surrogate_ipv4(address: Column, extra: int) -> Column:
    """Generate an IPv4 surrogate that preserves each octet's digit count.

    Once that format is saturated (``extra`` > 0), octets range from 1 to ``254 * extra`` instead.
    """

    def generate_octet(old: Column, place: Column) -> Column:
        if extra:
            return 1 + _draw(place, lit(254 * extra))
        min_value, n_choices = (
            lit(lookup)[length(old) - 1] for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _draw(place, n_choices)

    octets = transform(split(address, r"\."), generate_octet)
    return array_join(octets.cast("array<string>"), ".")


def _luhn_sum(digits: Column) -> Column:
    terms = transform(
        split(reverse(digits), "").cast("array<int>"),
        lambda digit, i: when((i % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _match_luhn_checksum(original: Column, digits: Column) -> Column:
    payload = left(digits, length(digits) - 1)
    check_digit = pmod(
        _luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )
