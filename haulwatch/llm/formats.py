"""PII formats: how each one is detected, validated, parsed and rendered."""

from __future__ import annotations

import calendar
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

# There are 73,049 days from 1900 through 2099, which is the product of these radices.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# The dd/MM values in a non-leap year whose day is above 12, so it cannot be mistaken for a month.
YEARS = range(1900, 2100)
UNAMBIGUOUS_DAY_MONTHS = [
    f"{day}/{month:02d}"
    for month in range(1, 13)
    for day in range(13, calendar.monthrange(YEARS[1], month)[1] + 1)
]

# Minimum value and number of possible values for octets of one, two and three digits.
OCTET_STARTS = [0, 10, 100]
OCTET_RADICES = [10, 90, 156]

# Number of valid SSN areas (001 to 899, excluding 666), groups and serials. None can be zero.
SSN_RADICES, UNUSED_AREA = [898, 99, 9999], 666

NATIONAL_DIGITS = 10


@dataclass(frozen=True)
class Format:
    """A PII format, defined as a one-to-one mapping between valid values and mixed-radix numbers.

    Attributes:
        kind: PII type. Formats of the same kind share a permutation, so a value stays linkable
            across notations.
        pattern: Regular expression that matches candidate values.
        is_valid: Checks whether a pattern match is a valid value.
        parse: Converts a value to its symbols and their radices.
        render: Formats replacement symbols using the original value's layout.
    """

    kind: str
    pattern: str
    parse: Callable[[Column], tuple[Column, Column]]
    render: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of `pattern` in `value` with `replacements`, in order."""
    interleaved = zip_with(
        split(value, pattern), replacements, lambda part, new: concat_ws("", part, new)
    )
    return array_join(interleaved, "")


def _to_decimal_symbols(
    digits: Column, is_preserved: Callable[[Column], Column]
) -> tuple[Column, Column]:
    """Return the digits and their radices (all 10), skipping positions where `is_preserved`."""
    symbols = F.filter(digits, lambda _, index: ~is_preserved(index))
    return symbols, array_repeat(lit(10), size(symbols))


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(digits), apply_weight), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _parse_card(value: Column) -> tuple[Column, Column]:
    return _to_decimal_symbols(
        _extract_digits(left(value, length(value) - 1)), lambda index: index == 0
    )


def _render_card(value: Column, symbols: Column) -> Column:
    """Keep the first digit and set the check digit to preserve the original Luhn remainder."""
    payload = concat(F.slice(_extract_digits(value), 1, 1), symbols)
    check_digit = _luhn_remainder(_extract_digits(value)) - _luhn_remainder(
        array_append(payload, 0)
    )
    return _replace_matches(
        value, r"\d", array_append(payload, pmod(check_digit, lit(10)))
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    return aggregate(_extract_matches(rotated, r"\w"), lit(0), update_remainder)


def _render_iban(value: Column, symbols: Column) -> Column:
    country = substring(value, 1, 2)
    account = _replace_matches(substr(value, lit(5)), r"\d", symbols)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _is_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _parse_phone(value: Column) -> tuple[Column, Column]:
    """Parse up to the last ten digits, so a number matches with or without its country code."""
    prefix_length = greatest(
        size(_extract_digits(value)) - NATIONAL_DIGITS,
        value.startswith("+").cast("int"),
    )
    return _to_decimal_symbols(
        _extract_digits(value), lambda index: index < prefix_length
    )


def _render_phone(value: Column, symbols: Column) -> Column:
    prefix = F.slice(
        _extract_digits(value), 1, size(_extract_digits(value)) - size(symbols)
    )
    return _replace_matches(value, r"\d", concat(prefix, symbols))


def _parse_ssn(value: Column) -> tuple[Column, Column]:
    def to_symbol(part: Column, index: Column) -> Column:
        return part - 1 - ((index == 0) & (part > UNUSED_AREA)).cast("int")

    return transform(split(value, "-").cast("array<int>"), to_symbol), lit(SSN_RADICES)


def _render_ssn(value: Column, symbols: Column) -> Column:
    area, group, serial = (symbols[index] + 1 for index in range(3))
    valid_area = area + (area >= UNUSED_AREA).cast("int")
    return format_string("%03d-%02d-%04d", valid_area, group, serial)


def _lookup_by_octet_width(table: list[int], octet: Column) -> Column:
    return element_at(lit(table), length(octet))


def _parse_ipv4(value: Column) -> tuple[Column, Column]:
    octets = _extract_matches(value, r"\d+")
    return (
        transform(
            octets,
            lambda octet: octet.cast("int")
            - _lookup_by_octet_width(OCTET_STARTS, octet),
        ),
        transform(octets, lambda octet: _lookup_by_octet_width(OCTET_RADICES, octet)),
    )


def _render_ipv4(value: Column, symbols: Column) -> Column:
    original = _extract_matches(value, r"\d+")
    octets = zip_with(
        original,
        symbols,
        lambda octet, symbol: symbol + _lookup_by_octet_width(OCTET_STARTS, octet),
    )
    return array_join(octets.cast("array<string>"), ".")


def _date_format(pattern: str, output_template: str, iso_template: str) -> Format:
    def to_day_offset(value: Column) -> Column:
        iso_date = regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", iso_template)
        return datediff(iso_date.try_cast("date"), lit(FIRST_DAY))

    def parse(value: Column) -> tuple[Column, Column]:
        symbols = array(
            floor(to_day_offset(value) / DAY_RADICES[1]),
            to_day_offset(value) % DAY_RADICES[1],
        )
        return symbols, lit(list(DAY_RADICES))

    def render(value: Column, symbols: Column) -> Column:
        new_date = date_add(lit(FIRST_DAY), symbols[0] * DAY_RADICES[1] + symbols[1])
        return regexp_replace(
            new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", output_template
        )

    return Format(
        "date", pattern, parse, render, lambda value: to_day_offset(value).isNotNull()
    )


def _day_first_format(day_months: Sequence[str], years: Sequence[int]) -> Format:
    """Build a dd/MM/yyyy format limited to `day_months`, so no output parses as MM/dd/yyyy."""

    def to_string_array(values: Sequence[object]) -> Column:
        return split(lit(" ".join(map(str, values))), " ")

    def parse(value: Column) -> tuple[Column, Column]:
        day_pos = array_position(to_string_array(day_months), substring(value, 1, 5))
        year_pos = array_position(to_string_array(years), substring(value, 7, 4))
        return array(day_pos - 1, year_pos - 1), lit([len(day_months), len(years)])

    def render(value: Column, symbols: Column) -> Column:
        return concat_ws(
            "/",
            to_string_array(day_months)[symbols[0]],
            to_string_array(years)[symbols[1]],
        )

    def is_valid(value: Column) -> Column:
        return array_min(parse(value)[0]) >= 0

    return Format("day_first_date", SLASH_DATE_PATTERN, parse, render, is_valid)


def _alphanumeric_format(
    kind: str, pattern: str, char_pattern: str, alphabets: list[str]
) -> Format:
    """Build a format that replaces each `char_pattern` match, preserving its alphabet and case."""

    def get_alphabet(char: Column) -> Column:
        return F.filter(
            lit(alphabets), lambda alphabet: alphabet.contains(lower(char))
        )[0]

    def parse(value: Column) -> tuple[Column, Column]:
        chars = _extract_matches(value, char_pattern)
        return (
            transform(
                chars, lambda char: position(lower(char), get_alphabet(char)) - 1
            ),
            transform(chars, lambda char: length(get_alphabet(char))),
        )

    def render(value: Column, symbols: Column) -> Column:
        def render_char(old_char: Column, symbol: Column) -> Column:
            new_char = substring(get_alphabet(old_char), symbol + 1, 1)
            is_upper = (old_char != lower(old_char)) | (value == upper(value))
            return when(is_upper, upper(new_char)).otherwise(new_char)

        return _replace_matches(
            value,
            char_pattern,
            zip_with(_extract_matches(value, char_pattern), symbols, render_char),
        )

    return Format(kind, pattern, parse, render)


CARD_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
YEAR_PATTERN = r"(?:19|20)\d\d"
SLASH_DATE_PATTERN = rf"\d\d/\d\d/{YEAR_PATTERN}"

# A trailing letters-only group is treated as a word following the IBAN (such as BIC or EUR),
# except for Malta, Mauritius and the Seychelles.
IBAN_GROUPS_PATTERN = r"(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?"
SPACED_ACCOUNT_PATTERN = rf"(?<=(?:MT|MU|SC)\d\d){IBAN_GROUPS_PATTERN}|{IBAN_GROUPS_PATTERN}(?<! [A-Z]{{1,4}})"

# Order matters: a value uses the first format whose pattern and validation both pass.
FORMATS = (
    _alphanumeric_format(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        r"[A-Za-z\d](?=.*@)",
        [string.ascii_lowercase, string.digits],
    ),
    _alphanumeric_format(
        "hex_token", r"[A-Fa-f\d]{32,128}", r"\w", [string.digits + "abcdef"]
    ),
    Format(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|{SPACED_ACCOUNT_PATTERN})",
        lambda value: _to_decimal_symbols(
            _extract_digits(value), lambda index: index < 2
        ),
        _render_iban,
        _is_iban,
    ),
    Format(
        "card",
        CARD_NUMBER_PATTERN,
        _parse_card,
        _render_card,
        lambda v: _luhn_remainder(_extract_digits(v)) == 0,
    ),
    # Mistyped card numbers and account numbers can fail the Luhn check but are still PII.
    Format("account", CARD_NUMBER_PATTERN, _parse_card, _render_card),
    Format(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        _parse_ssn,
        _render_ssn,
        lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
    ),
    _date_format(rf"{YEAR_PATTERN}-\d\d-\d\d", "$1-$2-$3", "$1-$2-$3"),
    _date_format(SLASH_DATE_PATTERN, "$2/$3/$1", "$3-$1-$2"),
    _day_first_format(UNAMBIGUOUS_DAY_MONTHS, YEARS),
    _day_first_format(["29/02"], [year for year in YEARS if calendar.isleap(year)]),
    _date_format(rf"\d\d\.\d\d\.{YEAR_PATTERN}", "$3.$2.$1", "$3-$2-$1"),
    Format(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _parse_ipv4,
        _render_ipv4,
        lambda value: ~value.rlike(r"\b(?:0\d|25[6-9]|2[6-9]\d|[3-9]\d\d)"),
    ),
    Format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        _parse_phone,
        _render_phone,
    ),
)
