"""Format-preserving pseudonymization of personal data (PII).

Only values that pass their format's validation are replaced, and their pseudonyms are valid too: card numbers have
a correct check digit and dates are real calendar dates. Pseudonyms come from a keyed permutation, so the mapping
is one-to-one and consistent across all documents, without a lookup table or a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    date_format,
    floor,
    format_string,
    get,
    left,
    lit,
    lower,
    lpad,
    pmod,
    position,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from ordermart.functions import case_when
from ordermart.llm.documents import with_struct_fields
from ordermart.llm.expressions import let, matches, record, prefix_scan, total
from ordermart.llm.feistel import FeistelCipher

# Dates are permuted among the 73,049 = 17 x 4,297 days of the years 1900 to 2099.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Each character of an email's local part is substituted within its own alphabet; other characters are unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` returns the pseudonym for a match of ``pattern``, or null if the match is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _rewrite_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first (network) digit and recomputing the Luhn check digit."""

    def permute_card(digits: Column) -> Column:
        payload = concat(
            F.slice(digits, 1, 1),
            _permute_decimal(F.slice(digits, 2, size(digits) - 2), cipher, "card"),
        )
        with_check_digit = let(
            payload,
            lambda permuted: array_append(
                permuted, pmod(-_luhn_sum(array_append(permuted, 0)), 10).cast("int")
            ),
        )
        return when(
            _luhn_sum(digits) % 10 == 0, _replace_digits(value, with_check_digit)
        )

    return let(_extract_digits(value), permute_card)


def _rewrite_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and all letters and recomputing the mod-97 check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def with_check_digits(number: Column) -> Column:
        check_digits = 98 - _modulo_97(concat(number, country, lit("00")))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), number)

    permuted_account = _replace_digits(
        account, _permute_decimal(_extract_digits(account), cipher, country)
    )
    return when(
        with_check_digits(account) == value, let(permuted_account, with_check_digits)
    )


def _rewrite_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid range: areas 001 to 899 except 666, and no all-zero part."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))

    def format_ssn(permuted: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            permuted[0] + when(permuted[0] < 665, 1).otherwise(2),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    ranks = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _rewrite_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits, so a number gets the same pseudonym with or without its country code."""
    digits = _extract_digits(value)
    national_number = _permute_decimal(F.slice(digits, -10, 10), cipher, "phone")
    return _replace_digits(
        value, concat(F.slice(digits, 1, size(digits) - 10), national_number)
    )


def _rewrite_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, preserving the first two digits of the country code."""
    digits = _extract_digits(value)
    permuted_suffix = _permute_decimal(
        F.slice(digits, 3, size(digits)), cipher, "phone"
    )
    return _replace_digits(value, concat(F.slice(digits, 1, 2), permuted_suffix))


def _rewrite_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    lower_bounds = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    ranks = cipher.permute(
        zip_with(octets, lower_bounds, lambda octet, bound: octet - bound),
        radices,
        "ip",
    )
    is_valid = (array_max(octets) <= 255) & (_join_with_dots(octets) == value)
    return when(
        is_valid,
        _join_with_dots(
            zip_with(ranks, lower_bounds, lambda rank, bound: rank + bound)
        ),
    )


def _build_date_format(layout: str) -> PiiFormat:
    """Build the PII format for dates in ``layout``. A date maps to the same pseudonym in every layout."""

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        parts = [
            substring(value, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        first_day, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES
        day_offset = date_diff(concat_ws("-", *parts).try_cast("date"), first_day)
        permuted = cipher.permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
            "date",
        )
        formatted = let(
            permuted,
            lambda digits: date_format(
                date_add(first_day, digits[0] * low_radix + digits[1]), layout
            ),
        )
        return when(day_offset.between(0, high_radix * low_radix - 1), formatted)

    return PiiFormat(
        "date",
        _number("".join(r"\d" if char.isalpha() else f"[{char}]" for char in layout)),
        rewrite,
    )


def _rewrite_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part case-insensitively, preserving its capitalization and the domain."""
    domain = substring_index(value, "@", -1)

    def attach_alphabet(char: Column) -> Column:
        matching_alphabets = F.filter(
            lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(lower(char))
        )
        return record(
            sign=char,
            alphabet=coalesce(get(matching_alphabets, 0), left(lower(char), lit(1))),
        )

    def substitute_char(char: Column, rank: Column) -> Column:
        replacement = substring(char["alphabet"], rank + 1, 1)
        case_matched = when(char["sign"] == lower(char["sign"]), replacement).otherwise(
            upper(replacement)
        )
        return when(F.length(char["alphabet"]) > 1, case_matched).otherwise(
            char["sign"]
        )

    def permute_local_part(chars: Column) -> Column:
        ranks = transform(
            chars,
            lambda char: position(left(lower(char["sign"]), lit(1)), char["alphabet"])
            - 1,
        )
        radices = transform(chars, lambda char: F.length(char["alphabet"]))
        return array_join(
            zip_with(
                chars, cipher.permute(ranks, radices, lower(domain)), substitute_char
            ),
            "",
        )

    local_part = transform(
        matches(substring_index(value, "@", 1), "."), attach_alphabet
    )
    return concat(let(local_part, permute_local_part), lit("@"), domain)


def _number(pattern: str) -> str:
    """Add boundaries so ``pattern`` can't match inside a word or longer number. A ``T`` and a time may follow."""
    return (
        rf"(?<![A-Za-z0-9])(?<!\d[./-])(?:{pattern})(?![A-SU-Za-z0-9]|T(?!\d)|[./-]\d)"
    )


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d._+-])[\p{L}\d._+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        _number(r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"),
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        _number(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _rewrite_card,
    ),
    PiiFormat("ssn", _number(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "phone",
        _number(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
        _rewrite_north_american_phone,
    ),
    PiiFormat("phone", _number(r"\+1(?:[ .-]?\d){10}"), _rewrite_north_american_phone),
    PiiFormat(
        "phone", _number(r"\+[2-9](?:[ .-]?\d){7,14}"), _rewrite_international_phone
    ),
    PiiFormat("ip", _number(r"\d{1,3}(?:\.\d{1,3}){3}"), _rewrite_ip_address),
    *map(_build_date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")),
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the PII throughout each ``text`` and record the replaced spans in ``personal_data``.

    Each span has a ``kind``, ``start`` and exclusive ``end``, with offsets in code points. The text's length and
    all other content, including invalid numbers, are preserved. A digest of ``key`` appears in the query plan,
    so protect plans and event logs like the key itself.

    Null or empty text is unchanged and has no spans. Rows are processed independently. An existing
    ``personal_data`` column is overwritten and other columns pass through.
    """
    return _rewrite_texts(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_texts(docs, FeistelCipher(key, inverse=True))


def _rewrite_texts(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    text = col("text")
    pii_pattern = "|".join(fmt.pattern for fmt in PII_FORMATS)

    def rewrite_match(value: Column, preceding_text: Column) -> Column:
        branches = (
            (
                value.rlike(rf"\A{fmt.pattern}\z"),
                record(kind=lit(fmt.kind), new=fmt.rewrite(value, cipher)),
            )
            for fmt in PII_FORMATS
        )
        return record(
            gap=preceding_text,
            old=coalesce(value, lit("")),
            outcome=case_when(branches),
        )

    def build_span(part: Column, end: Column) -> Column:
        span = record(
            kind=part["outcome"]["kind"], start=end - F.length(part["old"]), end=end
        )
        return when(part["outcome"]["new"].isNotNull(), span)

    def render_part(part: Column) -> Column:
        return concat(part["gap"], coalesce(part["outcome"]["new"], part["old"]))

    def assemble(parts: Column) -> Column:
        rendered = transform(parts, render_part)
        lengths = transform(rendered, lambda part: F.length(part).cast("long"))
        spans = zip_with(
            parts, prefix_scan(lengths, lambda acc, length: acc + length), build_span
        )
        return record(text=array_join(rendered, ""), personal_data=array_compact(spans))

    rewritten = let(
        zip_with(matches(text, pii_pattern), split(text, pii_pattern), rewrite_match),
        assemble,
    )
    unchanged = record(text=text, personal_data=array().cast(_SPANS_SCHEMA))
    return with_struct_fields(
        docs, when(text.rlike(r"[\d@]"), rewritten).otherwise(unchanged)
    )


def _extract_digits(value: Column) -> Column:
    return matches(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return matches(value, r"\d+").cast("array<int>")


def _join_with_dots(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ".")


def _permute_decimal(
    digits: Column, cipher: FeistelCipher, tweak: Column | str
) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _replace_digits(value: Column, digits: Column) -> Column:
    return array_join(
        zip_with(
            split(value, r"\d"),
            digits,
            lambda prefix, digit: concat_ws("", prefix, digit),
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(transform(reverse(digits), apply_weight))


def _modulo_97(text: Column) -> Column:
    """Return ``text`` modulo 97, reading the letters A to Z as 10 to 35."""
    numbers = transform(
        matches(text, r"[A-Z\d]"), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
