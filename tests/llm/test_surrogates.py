"""Tests that PII surrogates preserve type, format, gender and script, and map entities one-to-one.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import re

import pytest

from tests.llm.support import assert_no_python_udfs, collect_by_id, make_documents_df
from trendmill.llm.entities import GIVEN_NAMES
from trendmill.llm.surrogates import with_surrogates

pytestmark = pytest.mark.usefixtures("merged_partitions")

MENTIONS = {
    "email": "Ann.Lee7@mail.example.org",
    "ipv4": "203.0.113.25",
    "national_id": "123-45-6789",
    "card": "4111 1111 1111 1111",
    "phone": "+1 (415) 555-0123",
    "iban": "DE89 3704 0044 0532 0130 00",
    "ipv6": "2001:db8::8a2e:370:7334",
    "access_key": "sk-madeUp0123456789forTests",
    "secret": 'token = "0123456789abcdef0123"',
}
TEXTS = MENTIONS | {
    "again": "ANN.LEE7@MAIL.EXAMPLE.ORG 4111-1111-1111-1111 415.555.0123",
    "lower": "to ann.lee@example.org, at abcd:ef::face or key: madeupfortestsonly7. ",
    "latin": "Mary Smith met John Smith and Dr. Jones; then Smith left.",
    "cyrillic": "Ольга Петрова Иван Петров почта@пример.рф",
    "greek": "Νίκος Παππάς Ελένη",
    "clean": "Version 1.2.3.4.5 of 2024-01-15 costs 1,299.99; pi is 3.141592653589793. Smith",
    "long": "word " * 200_000 + "203.0.113.25",
    "empty": "",
    "null": None,
}


def mask_texts(spark, texts, key="test key"):
    rows_by_id = collect_by_id(with_surrogates(make_documents_df(spark, texts), key))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def rows(spark):
    return dict(zip(TEXTS, mask_texts(spark, list(TEXTS.values())), strict=True))


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("kind", MENTIONS)
def test_replaces_each_entity_type_preserving_format(rows, kind):
    assert (rows[kind].n_entities, rows[kind].entity_kinds) == (1, kind)
    assert rows[kind].text != MENTIONS[kind] and shape(rows[kind].text) == shape(
        MENTIONS[kind]
    )


def test_surrogates_are_valid_for_entity_type(rows):
    digits = [int(digit) for digit in reversed(rows["card"].text.replace(" ", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = rows["iban"].text.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(int(octet) < 256 for octet in rows["ipv4"].text.split("."))
    assert re.fullmatch('token = "[0-9a-f]{20}"', rows["secret"].text)
    assert rows["phone"].text.startswith("+1 (") and rows["email"].text.endswith(".org")


def test_surrogates_are_consistent_across_formats_and_documents(rows):
    email, card, phone = rows["again"].text.split()
    assert email == rows["email"].text.upper()
    assert card == rows["card"].text.replace(" ", "-")
    assert phone.split(".") == re.findall(r"\d+", rows["phone"].text)[1:]
    assert rows["long"].text == "word " * 200_000 + rows["ipv4"].text


def test_detects_mentions_starting_with_lowercase_letters(rows):
    assert (rows["lower"].n_entities, rows["lower"].entity_kinds) == (
        3,
        "email,ipv6,secret",
    )


def test_name_surrogates_preserve_gender_script_and_shared_surnames(rows):
    pattern = r"(\w+) (\w+) met (\w+) \2 and Dr\. (\w+); then \2 left\."
    female_name, surname, male_name, doctor_surname = re.fullmatch(
        pattern, rows["latin"].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                doctor_surname,
                "Mary",
                "Smith",
                "John",
                "Jones",
            }
        )
        == 8
    )
    pattern = r"(\w+) ([А-Я][а-я]+)ова (\w+) \2ов [а-я]{5}@[а-я]{6}\.рф"
    female_name, surname, male_name = re.fullmatch(
        pattern, rows["cyrillic"].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert surname != "Петр"
    male_name, surname, female_name = rows["greek"].text.split()
    assert (
        male_name in GIVEN_NAMES["Greek", "male"]
        and female_name in GIVEN_NAMES["Greek", "female"]
    )
    assert re.fullmatch("[Α-Ω][α-ω]+άς", surname) and surname != "Παππάς"


@pytest.mark.parametrize("name", ["clean", "empty", "null"])
def test_preserves_pii_free_texts_and_extra_columns(rows, name):
    assert (rows[name].text, rows[name].n_entities, rows[name].kind) == (
        TEXTS[name],
        0,
        "extra",
    )


def test_resolves_collisions_in_small_value_space(spark):
    addresses = [".".join(f"{number:04}") for number in range(1000, 10_000, 15)]
    surrogates = {row.text for row in mask_texts(spark, addresses)}
    assert len(surrogates) == len(addresses) and surrogates.isdisjoint(addresses)


def test_surrogates_depend_on_key_and_match_for_duplicate_rows_with_null_ids(
    spark, rows
):
    docs = make_documents_df(spark, [MENTIONS["email"]] * 2, [None, None])
    same_key_df, other_key_df = (
        with_surrogates(docs, key) for key in ("test key", "other key")
    )
    assert [row.text for row in same_key_df.collect()] == [rows["email"].text] * 2
    assert other_key_df.first().text != rows["email"].text
    assert_no_python_udfs(same_key_df)


def test_handles_empty_input(spark):
    assert mask_texts(spark, []) == []
