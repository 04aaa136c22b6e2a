"""Lenient parsers for manually entered and vendor-supplied text. Unparseable values become null.

Each parser validates the format before casting. Spark's casts alone are too permissive (a five-digit
spreadsheet serial parses as a year) and incur the cost of an exception for every malformed value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from fundstrata.functions.names import column

# Regex patterns for the accepted input formats.
WHOLE_NUMBER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
PLAIN_ID = r"\A[0-9]{1,18}\z"
PLAIN_AMOUNT = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"
FULL_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOOSE_ISO_DATE = r"(?s)\A *(?!0000)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)? *\z"
US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
DAY_STAMP = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
DATED_FILE_NAME = r"(?i)_([0-9]{8})\.csv\z"


def _cast_if_matches(
    text: Column | str, pattern: str, data_type: DataType | str
) -> Column:
    text = column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def _parse_iso_or_us_date(text: Column | str, iso_pattern: str) -> Column:
    text = column(text)
    us_as_iso = regexp_replace(text, US_DATE, "$3-$1-$2")
    return (
        when(text.rlike(iso_pattern), text)
        .when(text.rlike(US_DATE), us_as_iso)
        .try_cast("date")
    )


def tolerant_id(text: Column | str) -> Column:
    """Parse a manually entered id as bigint: ``' 007'`` becomes 7, while ``'7.0'`` and ``'#N/A'`` become null."""
    return _cast_if_matches(text, WHOLE_NUMBER, "bigint")


def plain_id(text: Column | str) -> Column:
    """Parse a digits-only string of up to 18 digits as bigint."""
    return _cast_if_matches(text, PLAIN_ID, "bigint")


def plain_amount(text: Column | str) -> Column:
    """Parse an unsigned amount with up to 12 integer digits and 2 decimal places."""
    return _cast_if_matches(text, PLAIN_AMOUNT, "decimal(14,2)")


def plain_date(text: Column | str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` or ``M/d/yyyy`` format."""
    return _parse_iso_or_us_date(text, FULL_ISO_DATE)


def parse_mixed_date(text: Column | str) -> Column:
    """Parse a date as ``yyyy[-M[-d]]`` (optionally padded or followed by a time) or ``M/d/yyyy``."""
    return _parse_iso_or_us_date(text, LOOSE_ISO_DATE)


def parse_as(text: Column | str, data_type: DataType) -> Column:
    """Parse text as ``data_type`` using the lenient parser for that type."""
    match data_type:
        case StringType():
            return column(text)
        case IntegralType():
            return _cast_if_matches(text, WHOLE_NUMBER, data_type)
        case DecimalType():
            return _cast_if_matches(text, DECIMAL_NUMBER, data_type)
        case DateType():
            return parse_mixed_date(text)
        case _:
            return column(text).try_cast(data_type)


def parse_day_stamp(text: Column | str) -> Column:
    """Parse a valid date in strict ``yyyyMMdd`` format."""
    text = column(text)
    return when(
        text.rlike(DAY_STAMP), regexp_replace(text, DAY_STAMP, "$1-$2-$3")
    ).try_cast("date")


def snapshot_date_from_path(path: Column | str) -> Column:
    """Extract the date from a file name ending in ``_yyyyMMdd.csv``, or return null."""
    return parse_day_stamp(regexp_extract(column(path), DATED_FILE_NAME, 1))


def parse_key_list(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed names, preserving order, duplicates and empty entries."""
    return transform(split(column(text), ","), lambda name: trim(name))


def mail_address(text: Column | str) -> Column:
    """Trim and lowercase an email address for matching, or return null if it has no ``@``."""
    text = column(text)
    return when(text.contains("@"), lower(trim(text)))
