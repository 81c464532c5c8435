from __future__ import annotations

import datetime
import ipaddress
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from ordermart.llm import jobs
from ordermart.llm.feistel import FeistelCipher
from ordermart.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    to_sorted_tuples,
)

# The key and all PII values in this module are synthetic test data.
KEY = "test key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0142": "phone",
    "555-555-0142": "phone",
    "+15555550142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.41": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Renée.Doe42@mail.example.com": "email",
}
INVALID_PII = (
    "4111111111111112 DE88370400440532013000 666-45-6789 192.0.2.256 1.2.3.4.5 01.2.3.4 "
    "2023-02-29 1850-01-01 v1.2 a@b 42"
)


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(value: str) -> str:
    letters_masked = "".join(
        "A" if char.isupper() else "a" if char.isalpha() else char for char in value
    )
    return re.sub(r"\d", "9", letters_masked)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    rows = [
        (doc_id, f"😀 See {value}, or [{value}].")
        for doc_id, value in enumerate(VALID_PII)
    ]
    pseudonyms = {}
    for row in pseudonymize(documents(spark, rows), KEY).collect():
        value = list(VALID_PII)[row.doc_id]
        (pseudonyms[value],) = {
            row.text[span.start : span.end] for span in row.personal_data
        }
        assert row.text == f"😀 See {pseudonyms[value]}, or [{pseudonyms[value]}]."
        assert [span.kind for span in row.personal_data] == [VALID_PII[value]] * 2
    return pseudonyms


def test_feistel_cipher_is_a_permutation_that_depends_on_key_and_tweak(spark):
    digits = expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = lit([7, 10, 3])
    key_tweak_pairs = [(KEY, "one"), (KEY, "two"), ("other key", "one")]
    permuted = [
        FeistelCipher(key).permute(digits, radices, tweak)
        for key, tweak in key_tweak_pairs
    ]
    columns = [
        list(map(tuple, column))
        for column in zip(*spark.range(210).select(digits, *permuted).collect())
    ]
    assert all(sorted(column) == sorted(columns[0]) for column in columns)
    assert len(set(map(tuple, columns))) == 4


def test_pseudonyms_differ_from_originals_and_preserve_format_and_validity(replaced):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in replaced.items()
    )
    assert all(
        passes_luhn(replaced[value])
        for value, kind in VALID_PII.items()
        if kind == "card"
    )
    for iban in (
        replaced[value].replace(" ", "")
        for value, kind in VALID_PII.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert ipaddress.ip_address(replaced["192.0.2.41"])
    assert replaced["Renée.Doe42@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert (
        len(
            {
                extract_digits(replaced[value])[-10:]
                for value in ("+1 (555) 555-0142", "555-555-0142", "+15555550142")
            }
        )
        == 1
    )
    day = datetime.date.fromisoformat(replaced["2024-02-29"])
    assert (replaced["29.02.2024"], replaced["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_depseudonymize_restores_original_text(spark):
    dates_text = " ".join(
        str(datetime.date(1999, 1, 1) + datetime.timedelta(offset))
        for offset in range(1500)
    )
    rows = [
        (1, "\n".join([*VALID_PII, INVALID_PII])),
        (2, dates_text),
        (3, "2024-05-06T10:00"),
    ]
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY).withColumn(
        "hidden", col("text")
    )
    restored_rows = depseudonymize(pseudonymized_df, KEY).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in restored_rows
    ) == to_sorted_tuples(rows)
    assert all(row.hidden != row.text for row in restored_rows)


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    rows = [*EDGE_CASE_ROWS, (9, INVALID_PII)]
    actual = pseudonymize(
        documents(spark, rows).withColumn("personal_data", lit(1)), KEY
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    assert all(row.personal_data == [] and row["odd.name"] == 1 for row in actual)
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_all_pii_in_sample_is_replaced(spark, data_dir):
    result = {
        row.doc_id: row.text
        for row in jobs.pseudonymized_texts(spark, f"{data_dir}/sf0.01").collect()
    }
    replaced_count = 0
    for doc_id, text in load_sample_rows(data_dir):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+", text
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in result[doc_id] for value in pii_values)
        assert len(result[doc_id]) == len(text) and (result[doc_id] != text) == bool(
            pii_values
        )
        replaced_count += len(pii_values)
    assert replaced_count > 20
