"""Tests for PII pseudonymization. All personal data and keys here are synthetic."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest
from pyspark.sql.functions import lit

from splitline.llm.feistel import Feistel
from splitline.llm.jobs import pseudonymized_documents
from splitline.llm.pii import (
    SECRET_CONFIG_KEY,
    get_pseudonym_key,
    pseudonymize,
    depseudonymize,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_conflicting_columns,
    create_corpus,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    get_sample_dir,
)

KEY = "a key for testing"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
    "4222222222222",
]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82 WEST 1234 5698 7654 32",
]
PHONES = [
    "+1 (212) 555-0142",
    "212-555-0142",
    "+12125550142",
    "(212) 555-0142",
    "+44 (20) 7946 0958",
    "+34600123456",
]
IPV4_ADDRESSES = ["192.0.2.41", "255.255.255.255", "010.000.01.0"]
DATES = [
    "1984-02-29",
    "29.02.1984",
    "29/02/1984",
    "February 29, 1984",
    "29 February 1984",
    "1900-01-01",
    "2099/12/31",
]
EMAILS = [
    "Ana.Ruiz+5k@mail7.example.com",
    "ana.ruiz+5k@MAIL7.example.com",
    "zoë@example.org",
]
INTERNATIONAL_EMAILS = [
    "иван.петров@пример.рф",
    "ИВАН.ПЕТРОВ@пример.рф",
    "Łęśćżń@example.pl",
    "山田太郎@example.jp",
]
NBSP_VALUES = [
    value.replace(" ", space)
    for value in (CARDS[1], IBANS[1], PHONES[0])
    for space in "\u00a0\u202f"
]
IPV6_ADDRESSES = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
IDENTITY_NUMBERS = ["12345678Z", "12345678-Z", "Y-1234567-X"]
PII_VALUES = [
    *(
        *CARDS,
        *IBANS,
        *PHONES,
        *IPV4_ADDRESSES,
        *DATES,
        *EMAILS,
        "123-45-6789",
        "667-01-0001",
        "899-99-9999",
    ),
    *(
        *INTERNATIONAL_EMAILS,
        "weiß.𝐚@example.de",
        *NBSP_VALUES,
        *IPV6_ADDRESSES,
        *IDENTITY_NUMBERS,
    ),
]
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "41111111111111110000",
        "0.4111111111111111",
        "a4111111111111111",
        "DE88370400440532013000",
    ),
    *(
        "256.1.1.1",
        "1.2.3.4.5",
        "version 4.0.",
        "1985-02-29",
        "2020-13-01",
        "1899-12-31",
        "666-45-6789",
        "1:02:03",
    ),
    *("at @home", "a@b", "+5 12", "2125550142"),
    *("12345678A", "rows[2000::2]", "2001:1:2:3:4::5:6:7", "2001 2002 2003 2008"),
]
# PII with ambiguous boundaries. Maps each template, whose text must be preserved, to the values that fill it.
PII_IN_CONTEXT_CASES = {
    "in 2024 {} ran out": [CARDS[1]],
    "{} {}": [PHONES[5], PHONES[1]],
    "{} {}.": [PHONES[5], DATES[0]],
    "请联系{}或{}谢谢": [EMAILS[0], PHONES[1]],
    "カード{}です": [CARDS[0]],
}


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value: str) -> str:
    return "".join(
        {"Nd": "9", "Ll": "a", "Lu": "A", "Lo": "o"}.get(unicodedata.category(c), c)
        for c in value
    )


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    texts = [
        *PII_VALUES,
        *NON_PII_VALUES,
        *(
            template.format(*values)
            for template, values in PII_IN_CONTEXT_CASES.items()
        ),
    ]
    return {
        texts[row.doc_id]: row.text
        for row in pseudonymize(create_corpus(spark, enumerate(texts)), KEY).collect()
    }


def test_feistel_is_invertible_permutation_that_depends_on_key_and_tweak(spark):
    numbers = spark.range(3 * 10 * 7).selectExpr(
        "cast(array(id % 3, id % 10, id % 7) AS array<int>) AS digits"
    )

    def apply_cipher(cipher: Feistel, digits=numbers.digits, tweak: str = "one"):
        return cipher.permute(digits, lit([3, 10, 7]), lit(tweak))

    encrypted_col = apply_cipher(Feistel(KEY))
    decrypted_col = apply_cipher(Feistel(KEY, inverse=True), encrypted_col)
    columns = (
        encrypted_col,
        decrypted_col,
        apply_cipher(Feistel("another key")),
        apply_cipher(Feistel(KEY), tweak="two"),
    )
    plaintext, encrypted, decrypted, other_key, other_tweak = zip(
        *numbers.select("digits", *columns).collect()
    )
    assert sorted(encrypted) == sorted(plaintext) and decrypted == plaintext
    assert all(
        sum(a == b for a, b in zip(encrypted, other)) < 6
        for other in (plaintext, other_key, other_tweak)
    )


def test_replaces_pii_preserving_format_and_ignores_non_pii(pseudonyms):
    assert [value for value in PII_VALUES if pseudonyms[value] == value] == []
    assert [
        value
        for value in PII_VALUES
        if shape(pseudonyms[value]) != shape(value) and "February" not in value
    ] == []
    assert [pseudonyms[value] for value in NON_PII_VALUES] == NON_PII_VALUES


def test_ignores_epoch_timestamps_and_isbns_that_pass_luhn_check(spark):
    numbers = [
        f"{prefix}{digit}"
        for prefix in ("170000000000", "978000000000", "170000000000000000")
        for digit in range(10)
    ]
    text = " ".join(filter(passes_luhn, numbers))
    assert len(text.split()) == 3 and to_sorted_rows(
        pseudonymize(create_corpus(spark, [(1, text)]), KEY, ["card"])
    ) == [(1, text, 0)]


def test_pseudonyms_have_valid_checksums_and_formats(pseudonyms):
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in CARDS
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in IBANS):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        int(octet) < 256
        for address in IPV4_ADDRESSES
        for octet in pseudonyms[address].split(".")
    )
    assert [pseudonyms[phone][:3] for phone in PHONES[-2:]] == ["+44", "+34"]
    assert pseudonyms[EMAILS[0]].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for variants in (CARDS[:3], IBANS[:2], PHONES[:4]):
        assert len({extract_digits(pseudonyms[value])[-10:] for value in variants}) == 1
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%B %d, %Y", "%d %B %Y")
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in zip(DATES, date_formats)
            }
        )
        == 1
    )
    assert pseudonyms[EMAILS[0]].lower() == pseudonyms[EMAILS[1]].lower()


def test_international_email_pseudonyms_preserve_unicode_script(pseudonyms):
    def get_scripts(local_part: str) -> list[str]:
        return [unicodedata.name(char).split()[0] for char in local_part]

    for email in INTERNATIONAL_EMAILS:
        old, new = (value.split("@")[0] for value in (email, pseudonyms[email]))
        assert (
            get_scripts(new) == get_scripts(old)
            and sum(a == b for a, b in zip(old, new)) <= len(old) / 2
        )
    assert (
        pseudonyms[INTERNATIONAL_EMAILS[0]]
        == pseudonyms[INTERNATIONAL_EMAILS[1]].lower()
    )


def test_pseudonyms_are_consistent_across_nbsp_and_compressed_ipv6_forms(pseudonyms):
    assert all(
        pseudonyms[value].split() == pseudonyms[" ".join(value.split())].split()
        for value in NBSP_VALUES
    )
    assert len({IPv6Address(pseudonyms[value]) for value in IPV6_ADDRESSES}) == 1


def test_identity_number_pseudonyms_have_valid_check_letter(pseudonyms):
    for number in (pseudonyms[value].replace("-", "") for value in IDENTITY_NUMBERS):
        assert (
            number[-1]
            == "TRWAGMYFPDXBNJZSQVHLCKE"[int(number[:-1].replace("Y", "1")) % 23]
        )


def test_detects_pii_adjacent_to_numbers_or_cjk_text(pseudonyms):
    for template, values in PII_IN_CONTEXT_CASES.items():
        assert pseudonyms[template.format(*values)] == template.format(
            *map(pseudonyms.get, values)
        )


def test_adjacent_pii_values_in_long_text_round_trip(spark, pseudonyms):
    filler = f"{generate_text('long', 100_000)} {'a.' * 20_000} {'7' * 50_000}"
    rows = [*EDGE_CASE_DOCUMENTS, (1, f"{filler} ({' '.join(PII_VALUES)}).")]
    pseudonymized = pseudonymize(
        with_conflicting_columns(create_corpus(spark, rows)).repartition(2), KEY
    )
    assert not re.search("Python|Arrow", get_physical_plan(pseudonymized))
    pseudonymized.cache()
    expected = (
        1,
        f"{filler} ({' '.join(map(pseudonyms.get, PII_VALUES))}).",
        len(PII_VALUES),
    )
    assert_same_rows(
        to_sorted_rows(pseudonymized, "doc_id", "text", "n_pseudonyms"),
        [*((*row, 0) for row in EDGE_CASE_DOCUMENTS), expected],
    )
    assert_preserves_conflicting_columns(pseudonymized)
    assert_same_rows(
        to_sorted_rows(depseudonymize(pseudonymized, KEY), "doc_id", "text"), rows
    )


def test_date_pseudonyms_are_unique_and_unselected_kinds_are_unchanged(spark):
    docs = spark.range(0, 73_049, 37).selectExpr(
        "date_add('1900-01-01', int(id)) || ' 1.2.3.4' AS text"
    )
    texts = [row.text for row in pseudonymize(docs, KEY, kinds=["date"]).collect()]
    assert len(set(texts)) == len(texts)
    assert all(
        1900 <= date.fromisoformat(text.removesuffix(" 1.2.3.4")).year < 2100
        for text in texts
    )


def test_key_is_read_from_session_config_or_derived_from_corpus(spark):
    rows = list(enumerate(PII_VALUES))
    assert get_pseudonym_key(create_corpus(spark, rows)) == get_pseudonym_key(
        create_corpus(spark, rows[::-1])
    )
    assert get_pseudonym_key(create_corpus(spark, rows)) != get_pseudonym_key(
        create_corpus(spark, rows[1:])
    )
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, KEY)
    assert get_pseudonym_key(create_corpus(session, rows)) == KEY
    assert (
        pseudonymize(
            create_corpus(spark, []),
            get_pseudonym_key(create_corpus(spark, [])),
            ["card"],
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        pseudonymize(create_corpus(spark, rows), "")


def test_job_replaces_all_pii_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    results = {
        row.doc_id: row
        for row in pseudonymized_documents(spark, get_sample_dir("sf0.1")).collect()
    }
    for doc_id, text in load_sample_documents("sf0.1"):
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        result = results[doc_id]
        assert result.n_pseudonyms == len(values) and not any(
            value in result.text for value in values
        )
        assert (
            pii_pattern.split(result.text) == pii_pattern.split(text)
            if values
            else result.text == text
        )
