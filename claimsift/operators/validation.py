"""Validate and parse raw CSV lines against the header of their source file."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from claimsift.errors import InvalidDataError
from claimsift.functions import csv_fields
from claimsift.functions.basic import flag
from claimsift.functions.csv_fields import DEFAULT_FORMAT, CsvFormat
from claimsift.operators.skew import lookup, repartition_to_all_cores
from claimsift.schema import CLAIM_COLUMNS, SERVICE_DATE, SERVICE_TIME, ClaimColumn

LINE_FIELDS = ("line_id", "file_name", "line_no", "line_text")

# Spark config key for the maximum number of unknown columns. Exceeding it suggests missing headers.
EXTRA_COLUMNS_SETTING = "spark.claimsift.maxExtraColumns"
DEFAULT_MAX_EXTRA_COLUMNS = 1_000

Columns = Sequence[ClaimColumn]


def check_headers(lines: DataFrame, columns: Columns = CLAIM_COLUMNS) -> DataFrame:
    """Return each file's missing required columns, extra columns and data line count."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("n_data_lines")
    )
    names = coalesce("names", array())
    required = _required_headers(columns)
    missing = array_except(required, names)
    extra = F.filter(names, lambda name: ~array_contains(required, name))
    return line_counts.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        size(names).alias("n_columns"),
        array_join(missing, "|").alias("missing_columns"),
        array_join(extra, "|").alias("extra_columns"),
        "n_data_lines",
        flag(size(missing) == 0).alias("is_usable"),
    )


def validate_lines(
    lines: DataFrame,
    columns: Columns = CLAIM_COLUMNS,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Parse each data line into typed claim columns and add ``reject_reason`` (null if valid).

    The reason is the first failing check, in this order: missing_column, field_count, missing_id,
    bad_date, bad_number.
    """
    date_formats = csv_format.date_formats
    typed_df = _split_data_lines(lines, columns, csv_format).withColumns(
        {
            column.name: csv_fields.parse_as(
                _get_field_text(index), column.data_type, date_formats
            )
            for index, column in enumerate(columns)
        }
    )
    bad_number_conditions = [
        _get_field_text(index).isNotNull() & col(column.name).isNull()
        for index, column in enumerate(columns)
        if column.data_type in csv_fields.PLAIN_NUMBER_PATTERNS
    ]
    reject_reason = (
        when(~col("is_usable").eqNullSafe(True), "missing_column")
        .when(~_field_count_matches_header(), "field_count")
        .when(col("claim_id").isNull(), "missing_id")
        .when(col(SERVICE_DATE).isNull(), "bad_date")
        .when(reduce(or_, bad_number_conditions), "bad_number")
    )
    column_names = [column.name for column in columns]
    return typed_df.select(
        *LINE_FIELDS, *column_names, reject_reason.alias("reject_reason")
    )


def rejected_lines(lines: DataFrame, columns: Columns = CLAIM_COLUMNS) -> DataFrame:
    """Return the raw data lines that fail validation, with their ``reject_reason``."""
    validated_df = validate_lines(lines, columns).select(*LINE_FIELDS, "reject_reason")
    return validated_df.filter(col("reject_reason").isNotNull())


def parse_service_dates(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw text, parse status and parsed value of each line's service date.

    Lines whose field count does not match the header are skipped. With ``strict``, a missing or
    invalid date raises ``InvalidDataError`` identifying the first offending line.
    """
    date_columns = [column for column in CLAIM_COLUMNS if column.name == SERVICE_DATE]
    date_text = col("date_text")
    parsed_date = col(SERVICE_DATE)
    dates_df = (
        _split_data_lines(lines, date_columns, DEFAULT_FORMAT)
        .filter(_field_count_matches_header())
        .withColumn("date_text", _get_field_text(0))
        .withColumn(SERVICE_DATE, csv_fields.parse_date(date_text))
        .withColumn("date_status", csv_fields.date_status(date_text, parsed_date))
    )
    bad_row = (
        dates_df.filter(parsed_date.isNull()).orderBy("line_id").first()
        if strict
        else None
    )
    if bad_row:
        raise InvalidDataError(
            f"Line {bad_row.line_no} of {bad_row.file_name}: the service date {bad_row.date_text or ''!r} is "
            f"{bad_row.date_status}. Write a real day as yyyy-MM-dd or M/d/yyyy."
        )
    return dates_df.select("line_id", "date_text", "date_status", SERVICE_DATE)


def parse_service_times(claims: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse the ``date_of_service`` string into a date and add a ``service_time`` timestamp.

    If a value matches no format, raise ``InvalidDataError`` identifying one offending claim.
    """
    timestamp = csv_fields.parse_timestamp(col(SERVICE_DATE), date_formats)
    # Aggregate instead of filtering: a filter would recompute the date string for each format,
    # and first() would scan only a few partitions at a time.
    bad_row = claims.agg(
        F.min(when(timestamp.isNull(), struct("claim_id", SERVICE_DATE)))
    ).first()[0]
    if bad_row:
        raise InvalidDataError(
            f"Claim {bad_row[0]}: the service date {bad_row[1]!r} fits no format."
        )
    timestamped_df = claims.withColumn(SERVICE_TIME, timestamp)
    return timestamped_df.withColumn(SERVICE_DATE, col(SERVICE_TIME).cast("date"))


def infer_column_types(
    lines: DataFrame, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count each column's missing, integer, decimal and text values, and infer its type.

    As when reading without a schema, an integer column with missing values is widened to double.
    """
    fields_df = (
        _join_data_lines_with_files(_parse_headers(lines), lines, csv_format)
        .filter(size("names") == size("values"))
        .select(inline(arrays_zip("names", "values")).alias("column_name", "value"))
    )
    value = col("value")
    value_type = (
        when(value.isNull(), "missing")
        .when(value.rlike(csv_fields.INTEGER_PATTERN), "whole")
        .when(value.rlike(csv_fields.DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    counts = [
        count_if(col("kind") == name).alias(f"n_{name}")
        for name in ("missing", "whole", "decimal", "text")
    ]
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") + col("n_missing") > 0, "double")
        .otherwise("bigint")
    )
    # Union in the header names so that columns with no usable data lines still appear.
    header_names_df = _parse_headers(lines).select(explode("names"), lit(None))
    types_df = fields_df.select("column_name", value_type.alias("kind")).union(
        header_names_df
    )
    return (
        types_df.groupBy("column_name")
        .agg(*counts)
        .withColumn("inferred_type", inferred_type)
    )


def discover_columns(
    lines: DataFrame,
    known_columns: Columns = CLAIM_COLUMNS,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> tuple[ClaimColumn, ...]:
    """Return the known columns, followed by any others as ``extra_<name>`` with inferred types."""
    is_extra = ~col("column_name").isin([column.header for column in known_columns])
    limit = int(
        lines.sparkSession.conf.get(
            EXTRA_COLUMNS_SETTING, str(DEFAULT_MAX_EXTRA_COLUMNS)
        )
    )
    inferred_df = (
        infer_column_types(lines, csv_format).filter(is_extra).orderBy("column_name")
    )
    extra_columns = [
        ClaimColumn(
            row.column_name,
            "extra_" + re.sub(r"\W+", "_", row.column_name.lower()).strip("_"),
            "string" if row.inferred_type == "string" else "double",
        )
        for row in inferred_df.take(limit + 1)
    ]
    if len(extra_columns) > limit:
        raise InvalidDataError(
            f"The files have over {limit} unknown columns. Do some lack a header? "
            f"If not, raise {EXTRA_COLUMNS_SETTING}."
        )
    names = [column.name for column in extra_columns]
    collisions = [
        column.header for column in extra_columns if names.count(column.name) > 1
    ]
    if collisions:
        raise InvalidDataError(
            f"These headers differ only in case or punctuation: {collisions}."
        )
    return (*known_columns, *extra_columns)


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _required_headers(columns: Columns) -> Column:
    return lit([column.header for column in columns if column.required])


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = csv_fields.parse_header(col("line_text"))
    return lines.filter(col("line_no") == 1).select("file_name", names.alias("names"))


def _split_data_lines(
    lines: DataFrame, columns: Columns, csv_format: CsvFormat
) -> DataFrame:
    """Split data lines into ``values`` and add the ``positions`` of ``columns`` in each file."""
    positions = [
        array_position("names", column.header).cast("int") - 1 for column in columns
    ]
    layouts_df = _parse_headers(lines).select(
        "file_name",
        size("names").alias("n_columns"),
        array(*positions).alias("positions"),
        (size(array_except(_required_headers(columns), "names")) == 0).alias(
            "is_usable"
        ),
    )
    return _join_data_lines_with_files(layouts_df, lines, csv_format)


def _join_data_lines_with_files(
    files: DataFrame, lines: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Split data lines into ``values`` and join them to the per-file metadata in ``files``."""
    data_lines = repartition_to_all_cores(lines.filter(_is_data_line()))
    # Exploding a single-element array blocks predicate pushdown, so each line is parsed once
    # rather than once per filter on its values.
    values = array(csv_fields.parse_line(col("line_text"), csv_format.missing_tokens))
    return lookup(data_lines, files, ["file_name"]).withColumn(
        "values", explode(values)
    )


def _field_count_matches_header() -> Column:
    return size("values") == col("n_columns")


def _get_field_text(column_index: int) -> Column:
    return get("values", col("positions")[column_index])
