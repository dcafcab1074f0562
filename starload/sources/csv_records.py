"""Strict parsing of CSV records against a declared schema.

Spark's CSV reader tolerates stray quotes, does not enforce string lengths and cannot report which field is invalid.
Landing must reject such records and tell the sender why, so records are split and cast with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starload.model.schema import Field

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

# Accepted formats per type. Spark's casts are much more lenient, allowing padding, exponents and bare years.
DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
TYPE_PATTERNS = {
    IntegerType: r"[+-]?\d+",
    LongType: r"[+-]?\d+",
    DecimalType: r"[+-]?\d+(\.\d+)?",
    DateType: DAY,
    TimestampNTZType: DAY + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}


def parse_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse `record_text` by position into one typed column per field, and add error details for invalid records.

    `reason` is null for a valid record. Otherwise it is 'encoding' (not UTF-8), 'quoting', 'field_count', or 'length'
    or 'type' with the first invalid field in `column_name`. An unquoted empty field is null, and a quoted one is the
    empty string.
    """
    split_df = records.withColumn("_fields", _split_fields(col("record_text")))
    raw_df = split_df.withColumns(
        {
            _raw_column_name(field): _unquote(get("_fields", index))
            for index, field in enumerate(fields)
        }
    )
    typed_df = raw_df.withColumns({field.name: _cast_field(field) for field in fields})
    first_error = coalesce(
        when(~is_valid_utf8("record_text"), _fault("encoding")),
        when(col("_fields").isNull(), _fault("quoting")),
        when(size("_fields") != len(fields), _fault("field_count")),
        *(
            _field_error(field)
            for field in fields
            if field.max_length or field.dtype != StringType()
        ),
    )
    return typed_df.withColumn("_fault", first_error).select(
        *records.columns, *(field.name for field in fields), "_fault.*"
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if a quote or line break is misplaced."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~record.rlike(r'["\r\n]'), split(record, ",")).when(
        record.rlike(RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _raw_column_name(field: Field) -> str:
    return f"_given_{field.name}"


def _cast_field(field: Field) -> Column:
    raw_value = col(_raw_column_name(field))
    if field.dtype == StringType():
        return raw_value
    return when(
        raw_value.rlike(rf"\A{TYPE_PATTERNS[type(field.dtype)]}\z"),
        raw_value.try_cast(field.dtype),
    )


def _field_error(field: Field) -> Column:
    if field.max_length:
        return when(length(field.name) > field.max_length, _fault("length", field.name))
    return when(
        col(_raw_column_name(field)).isNotNull() & col(field.name).isNull(),
        _fault("type", field.name),
    )


def _fault(reason: str, column: str | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("column_name")
    )
