"""CSV record parsing and formatting, and address normalisation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    upper,
    when,
)

from ordermart.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def csv_fields(line: ColumnOrName) -> Column:
    """Split a record with ``split_csv_record`` and replace empty values with null."""
    return transform(split_csv_record(line), lambda value: nullif(value, lit("")))


def split_csv_record(line: ColumnOrName) -> Column:
    """Split a CSV record into an array of untrimmed values, or return null if its quoting is malformed.

    Quotes may only enclose a whole field, with inner quotes doubled. ``from_csv`` is unsuitable because it
    silently repairs malformed quoting.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    line = as_column(line)
    fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), transform(fields, unquote)
    )


def csv_record(*values: ColumnOrName) -> Column:
    """Format values as a CSV record, quoting only those that contain a comma, quote or line break."""

    def quote(value: ColumnOrName) -> Column:
        text = coalesce(as_column(value).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(quote, values))


def clean_zip(text: ColumnOrName) -> Column:
    """Trim and zero-pad a zip code to five digits; return null unless it consists of one to five digits."""
    digits = trim(text)
    return when(digits.rlike(r"\A[0-9]{1,5}\z"), lpad(digits, 5, "0"))


def clean_state(text: ColumnOrName) -> Column:
    """Trim and uppercase a state code; return null unless it consists of two ASCII letters."""
    letters = trim(text)
    return when(letters.rlike(r"\A[A-Za-z]{2}\z"), upper(letters))


def clean_city(text: ColumnOrName) -> Column:
    """Trim and lowercase a city name, strip accents and collapse repeated spaces; return null if empty."""

    # Spark has no Unicode normalisation. The UDF is nested so it is serialised to executors by value.
    @arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    unaccented = regexp_replace(decompose(lower(trim(text))), r"\p{Mn}", "")
    return nullif(regexp_replace(unaccented, " {2,}", " "), lit(""))
