"""All numbers, addresses, tokens and secrets in this module are synthetic test data."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from haulwatch.llm.feistel import ROUNDS, permute
from haulwatch.llm.pseudonyms import pseudonymise
from tests.llm.corpus import documents, generate_text, to_sorted_tuples

PII_TYPE_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "667-65-4321": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "192.0.2.77": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Ann.Lee7@mail.example.com": "email",
    "0123456789abcdef0123456789abcdef": "hex_token",
}

INVALID_PII_TEXT = "2023-02-29 300.1.1.1 1.2.3.4.5 666-12-3456 x4111111111111111 GB00WEST12345698765432"


def pseudonymize_texts(spark, texts, secret="made up"):
    rows = pseudonymise(documents(spark, enumerate(texts)), secret).collect()
    return [row.text for row in sorted(rows)]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn_remainder(number):
    weighted = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def test_permutation_is_bijective_and_reversible(spark):
    radices = [7, 10, 3]
    symbols = expr("array(id % 7, id DIV 7 % 10, id DIV 70)")
    permuted = permute(symbols, lit(radices), lit("k"))
    pairs = spark.range(210).select(symbols, permuted).collect()
    assert len({tuple(output) for _, output in pairs}) == 210
    assert sum(original == output for original, output in pairs) < 10

    def sha256_hex(*parts):
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    for original, state in pairs:
        for round_number in range(ROUNDS, 0, -1):
            round_key = sha256_hex(
                "k", round_number, radices, state[1 - round_number % 2 :: 2]
            )
            for i in range(round_number % 2, 3, 2):
                state[i] = (
                    state[i] - int(sha256_hex(round_key, i)[:15], 16)
                ) % radices[i]
        assert state == original


def test_pseudonyms_preserve_format_validity_and_referential_integrity(spark):
    text = "é " + ", ".join(PII_TYPE_BY_VALUE) + "."
    (row,) = pseudonymise(documents(spark, [(1, text)]), "made up").collect()
    pseudonyms = {
        value: match.pseudonym
        for value, match in zip(PII_TYPE_BY_VALUE, row.replaced, strict=True)
    }
    assert [match.kind for match in row.replaced] == list(PII_TYPE_BY_VALUE.values())
    assert row.text == "é " + ", ".join(pseudonyms.values()) + "."
    assert re.sub(r"\w", "x", row.text) == re.sub(r"\w", "x", text)
    assert not any(value in row.text for value in PII_TYPE_BY_VALUE)

    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert [
        luhn_remainder(pseudonyms[f"411111111111111{check_digit}"])
        for check_digit in "12"
    ] == [0, 1]
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    day = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["02/29/2024"], pseudonyms["29.02.2024"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.77"]).version == 4
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    email = pseudonyms["Ann.Lee7@mail.example.com"]
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@mail\.example\.com", email)

    assert pseudonymize_texts(spark, PII_TYPE_BY_VALUE) == list(pseudonyms.values())
    assert not set(pseudonymize_texts(spark, PII_TYPE_BY_VALUE, "another")) & set(
        pseudonyms.values()
    )


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73049, 37), 73048]
    ]
    (text,) = pseudonymize_texts(spark, [" ".join(dates)])
    pseudonyms = set(map(date.fromisoformat, text.split()))
    assert len(pseudonyms) == len(dates) and all(
        1900 <= day.year <= 2099 for day in pseudonyms
    )


def test_day_first_dates_remain_valid_and_unambiguous(spark):
    days = (date(1900, 1, 13) + timedelta(offset) for offset in range(0, 73037, 97))
    dates = sorted({f"{day:%d/%m/%Y}" for day in days if day.day > 12} | {"29/02/2024"})
    text, invalid_text = pseudonymize_texts(
        spark, [" ".join(dates), "29/02/1900 31/04/2020 13/13/2020"]
    )
    pseudonyms = {datetime.strptime(date_str, "%d/%m/%Y") for date_str in text.split()}
    assert len(pseudonyms) == len(dates) and min(day.day for day in pseudonyms) == 13
    assert sum(old == new for old, new in zip(dates, text.split())) < 3
    assert invalid_text == "29/02/1900 31/04/2020 13/13/2020"


def test_detects_iban_followed_by_a_word(spark):
    iban = "BE68 5390 0754 7034"
    alphanumeric_iban = "MU17 BOMM 0101 1010 3030 0200 000M UR"
    pseudonym, *others = pseudonymize_texts(
        spark, [iban, f"{iban} BIC", f"{iban} BANK EUR", alphanumeric_iban]
    )
    assert pseudonym != iban and others[:2] == [
        f"{pseudonym} BIC",
        f"{pseudonym} BANK EUR",
    ]
    assert others[2] != alphanumeric_iban and re.sub(r"\d", "", others[2]) == re.sub(
        r"\d", "", alphanumeric_iban
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, INVALID_PII_TEXT),
        (3, "7" * 100_000),
        (3, "a." * 50_000),
    ]
    result = pseudonymise(documents(spark, rows), "made up")
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, text, []) for doc_id, text in rows
    )
    long_text, short_text = pseudonymize_texts(
        spark, [f"{generate_text(1, 50_000)} 192.0.2.77", "192.0.2.77"]
    )
    assert long_text == f"{generate_text(1, 50_000)} {short_text}"
    with pytest.raises(ValueError):
        pseudonymise(result, "")
