"""Tests that every PII entity is replaced with a consistent surrogate of the same type and format.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import re
import time

import pytest

from quotewatch.llm.pii import replace_personal_data
from quotewatch.llm.pii.detection import find_mentions, iban_remainder, luhn_sum
from quotewatch.llm.pii.names import GIVEN_NAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    create_indexed_df,
)

PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN TEST PRIVATE KEY-----{}-----END TEST PRIVATE KEY-----"
)

# Each case is (mention, entity kind, regex that the surrogate must match).
PII_CASES = [
    (
        "Jo.Doe7@mail.example.com",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    ("иван@пример.рф", "email", r"[а-я]{4}@[а-я]{6}\.рф"),
    ("+1 (202) 555-0143", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("+49 30 5550 1234", "phone", r"\+49 \d\d \d{4} \d{4}"),
    ("203.0.113.45", "ipv4", r"[12]\d\d\.\d\.[12]\d\d\.\d\d"),
    ("2001:db8::7a", "ipv6", r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{2}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("GB82 WEST 1234 5698 7654 32", "iban", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
    ("000-12-3456", "national_id", r"\d{3}-\d\d-\d{4}"),
    ('token = "0123456789abcdef"', "secret", r'token = "[0-9a-f]{16}"'),
    ("AKIA" + "TEST" * 4, "secret", r"AKIA[A-Z]{16}"),
    (
        "eyJtYWRlIHVw.eyJ0ZXN0Ijox.bm90IHJlYWw",
        "secret",
        r"eyJ\w{9}\.(?!eyJ0ZXN0)\w{12}\.(?!bm90IH)\w{11}",
    ),
    (
        "postgres://app:made!up@localhost/db",
        "secret",
        r"postgres://app:[a-z]{4}![a-z]{2}@localhost/db",
    ),
    ("password: Made4Test&7xyz", "secret", r"password: \w{9}&\d(?!xyz)[a-z]{3}"),
    ("/a?token=made1up23&page=2", "secret", r"/a\?token=\w{9}&page=2"),
    ("secret_key = 'm.a(d)e,u;p1'", "secret", r"secret_key = '\w\.\w\(\w\)\w,\w;\w\d'"),
    ("Bearer made.up.0123456789", "secret", r"Bearer [a-z]{4}\.[a-z]{2}\.\d{10}"),
    (
        PRIVATE_KEY_TEMPLATE.format("\nMade+Up/1\n"),
        "private_key",
        PRIVATE_KEY_TEMPLATE.format(r"\n\w{4}\+\w\w/\d\n"),
    ),
    (
        PRIVATE_KEY_TEMPLATE.format(r"\nMade+Up/2\n"),
        "private_key",
        PRIVATE_KEY_TEMPLATE.format(r"\\n\w{4}\+\w\w/\d\\n"),
    ),
    ("Tel.: 030 5550 1234", "phone", r"Tel\.: \d{3} \d{4} \d{4}"),
    ("00:00:5E:00:53:AF", "mac", r"([0-9A-F]{2}:){5}[0-9A-F]{2}"),
    ("12B Old Quill Road", "address", r"[1-9]\d[A-Z] [A-Z][a-z]{2} [A-Z][a-z]{4} Road"),
    ("7, rue de la Plume", "address", r"[1-9], rue de la [A-Z][a-z]{4}"),
    ("Calle del Tintero 45", "address", r"Calle del [A-Z][a-z]{6} [1-9]\d"),
    ("Federstraße 3a", "address", r"[A-Z][a-z]{4}straße [1-9][a-z]"),
    ("Dr. O'Quill-Vane", "family_name", r"Dr\. [A-Z]'[A-Z][a-z]{4}-[A-Z][a-z]{3}"),
]
NON_PII_TEXT = "Version 4.0.1 of 2021-03-14, 12:30:45, 999.1.1.1, pi 3.1415926535897932, a@b, Anna sang, password: unknown"


def run_pii_replacement(spark, texts: list, key: str = "key") -> list:
    return collect_ordered(
        replace_personal_data(create_indexed_df(spark, texts), key), "text"
    )


def test_surrogates_preserve_type_and_format(spark):
    texts = [f"See {mention}." for mention, _, _ in PII_CASES]
    rows = collect_ordered(
        replace_personal_data(create_indexed_df(spark, texts), "key"),
        "text",
        "n_replaced",
        "entity_kinds",
    )
    for (mention, kind, pattern), (text, n_replaced, kinds) in zip(PII_CASES, rows):
        assert re.fullmatch(rf"See {pattern}\.", text) and mention not in text
        assert (
            (n_replaced, kinds)
            == (1, [kind])
            == (1, [entity.kind for entity in find_mentions(text)])
        )
    values_by_kind = {
        entity.kind: entity.value for text, *_ in rows for entity in find_mentions(text)
    }
    assert (
        luhn_sum(values_by_kind["card"]) == 0
        and iban_remainder(values_by_kind["iban"]) == 1
    )


def test_text_without_pii_is_unchanged(spark):
    *non_pii_results, long_result = run_pii_replacement(
        spark, [*EDGE_CASE_TEXTS, NON_PII_TEXT, f"{VERY_LONG_TEXT} jo@example.com"]
    )
    assert non_pii_results == [*EDGE_CASE_TEXTS, NON_PII_TEXT]
    assert long_result.startswith(VERY_LONG_TEXT) and "example" not in long_result


@pytest.mark.parametrize(
    "text",
    [
        "http://example.com:80/a@b",
        "token = hashlib.sha256(x)",
        "Bearer of 2 notes",
        "3 cars on Quill Road",
        "hotel 12",
    ],
)
def test_pii_lookalikes_are_not_detected(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "eyJ-",
        "://a:",
        "token=",
        "token='a",
        "-----BEGIN PRIVATE KEY-----a",
        "1 Aa ",
        "&a",
    ],
)
def test_detection_avoids_catastrophic_backtracking(unit):
    start = time.process_time()
    find_mentions("token=" + unit * (500_000 // len(unit)))
    assert time.process_time() - start < 10


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quill met John Quill",
        "Ms. Quill, or Anna Vane, or just ANNA",
        "Иван Тестов и Ольга Тестова",
    ]
    first, second, third = (
        re.findall(r"\w+", text) for text in run_pii_replacement(spark, texts)
    )
    assert (
        first[0] in GIVEN_NAMES["LATIN", "female"]
        and first[3] in GIVEN_NAMES["LATIN", "male"]
    )
    assert (
        first[1] == first[4] == second[1] != second[4]
        and first[0] == second[3] == second[7].title()
    )
    assert (
        third[0] in GIVEN_NAMES["CYRILLIC", "male"]
        and third[3] in GIVEN_NAMES["CYRILLIC", "female"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ов", third[1]) and third[4] == third[1] + "а"
    assert not {"Anna", "John", "Quill", "Vane", "Иван", "Ольга", "Тестов"} & {
        *first,
        *second,
        *third,
    }


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    texts = ["+1 (202) 555-0143", "202.555.0143", "JO@EXAMPLE.COM", "jo@example.com"]
    intl_phone, national_phone, upper_email, lower_email = results = (
        run_pii_replacement(spark, texts)
    )
    assert (
        re.sub(r"\D", "", intl_phone) == "1" + national_phone.replace(".", "")
        and upper_email == lower_email.upper()
    )
    assert not set(results) & set(run_pii_replacement(spark, texts, key="another"))
    with pytest.raises(ValueError, match="key"):
        run_pii_replacement(spark, texts, key="")


def test_surrogates_are_unique_and_avoid_real_values_in_dense_value_space(
    spark, nothing_fits
):
    addresses = [".".join(f"1{n:03}") for n in range(1000)]
    surrogates = run_pii_replacement(spark, addresses + addresses[:1] * 500)
    assert len(set(surrogates)) == 1000 and not set(surrogates) & set(addresses)
    assert set(surrogates[1000:]) == {surrogates[0]}
