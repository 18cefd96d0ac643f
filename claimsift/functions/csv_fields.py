"""Split CSV lines into fields and parse the fields as dates and numbers.

Spark's CSV reader assumes the same column order in all files, trims values, parses leniently and
does not expose line numbers. None of that suits the delivered files, hence these expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

# Tokens parsed as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "None", "NaN")

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+\.[0-9]+\z"

# Accepted number format per column type. Nine digits always fit in an int.
PLAIN_NUMBER_PATTERNS = {
    "int": r"\A-?[0-9]{1,9}\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
}

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long free-text fields.
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a source's missing values and service dates.

    ``date_formats`` are Spark datetime patterns without a time zone, such as ``d/M/yyyy`` or
    ``yyyy-MM-dd HH:mm:ss``. They are tried in order after the two default formats and must match
    the whole field. ``keep_time_of_day`` adds a ``service_time`` column alongside the date.
    """

    missing_tokens: Sequence[str] = MISSING_TOKENS
    date_formats: Sequence[str] = ()
    keep_time_of_day: bool = False


DEFAULT_FORMAT = CsvFormat()


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, ignoring quotes in unquoted fields."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside it."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def parse_field(field: Column, missing_tokens: Sequence[str]) -> Column:
    """Return the unquoted field, or null if it is a missing-value token."""
    null_values = [*missing_tokens, *(f'"{token}"' for token in missing_tokens)]
    return when(~field.isin(null_values), unquote(field))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(line), unquote)


def parse_line(line: Column, missing_tokens: Sequence[str]) -> Column:
    """Parse a data line into an array of values, with null for missing values."""
    return transform(
        split_fields(line), lambda field: parse_field(field, missing_tokens)
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``yyyy-MM-dd``, ``M/d/yyyy`` or one of ``formats``; null if none match."""
    iso = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return coalesce(
        iso.try_cast("date"),
        *(_parse_with_pattern(text, fmt).cast("date") for fmt in formats),
    )


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse like :func:`parse_date`, but keep the time of day, defaulting to midnight."""
    midnight = parse_date(text).cast("timestamp_ntz")
    return coalesce(midnight, *(_parse_with_pattern(text, fmt) for fmt in formats))


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse as UTC, regardless of the session time zone, to avoid daylight saving gaps."""
    utc_text = when(
        text.rlike(_datetime_pattern_to_regex(pattern)), concat(text, lit("Z"))
    )
    micros = unix_micros(try_to_timestamp(utc_text, lit(f"{pattern}X")))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that enforces its digit counts.

    Spark's own parser accepts signs and any number of leading zeros.
    """
    regexes = {"yyyy": "(?!0000)[0-9]{4}"}
    regexes |= {letter: "[0-9]{1,2}" for letter in "MdHhms"}
    regexes |= {2 * letter: "[0-9]{2}" for letter in "yMdHhms"}
    tokens = (match[0] for match in re.finditer(r"(.)\1*", pattern))
    parts = (
        regexes.get(tok) or (re.escape(tok) if tok in " -/.:" else ".*?")
        for tok in tokens
    )
    return rf"\A{''.join(parts)}\z"


def date_status(text: Column, parsed_date: Column) -> Column:
    """Classify a date string as missing, invalid, iso or month_first, given its parsed value."""
    return (
        when(text.isNull(), "missing")
        .when(parsed_date.isNull(), "invalid")
        .when(text.contains("/"), "month_first")
        .otherwise("iso")
    )


def parse_as(text: Column, data_type: str, date_formats: Sequence[str] = ()) -> Column:
    """Parse text as the given Spark type, returning null if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text, date_formats)
    if data_type == "timestamp_ntz":
        return parse_timestamp(text, date_formats)
    return when(text.rlike(PLAIN_NUMBER_PATTERNS[data_type]), text).cast(data_type)
