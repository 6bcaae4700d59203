"""Which JSON values each column type accepts. Anything else is mistyped and gives null."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from rowtide.functions import json_values
from rowtide.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND

# The years 1 to 9999, in days since 1970.
MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days

# Patterns of marked strings, hence the leading space.
_ISO_DATE_PATTERN = r"^ (?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_NON_FINITE_PATTERN = r"^ (NaN|-?Infinity)\z"


@dataclass(frozen=True)
class JsonEncoding:
    """How a topic's senders write the values that JSON has no type for.

    By default a date is ISO text, and a timestamp is ISO text or whole seconds since 1970.

    :param avro_times: integers are Avro's days and microseconds since 1970, and timestamp text
        must be a complete instant with seconds and zone.
    :param quoted_non_finite: the strings "NaN", "Infinity" and "-Infinity" are numbers.
    """

    avro_times: bool = False
    quoted_non_finite: bool = False


def cast_json_value(
    value: Column, data_type: DataType, spelling: JsonEncoding
) -> Column:
    """A marked JSON value as ``data_type``. A mistyped part is null while its siblings stay."""
    match data_type:
        case StringType():
            return json_values.as_text(value)
        case IntegerType() | LongType():
            return json_values.as_integer(value, data_type)
        case FloatType() | DoubleType():
            return _parse_float(value, spelling).cast(data_type)
        case BooleanType():
            return F.when(value.isin("true", "false"), value == "true")
        case DateType():
            return _parse_date(value, spelling)
        case TimestampType():
            return _parse_timestamp(value, spelling)
        case ArrayType(elementType=element_type):
            items = json_values.elements(value)
            return F.transform(
                items, lambda item: cast_json_value(item, element_type, spelling)
            )
        case MapType(keyType=StringType()):
            return F.when(value.startswith("{"), _parse_map(value, data_type, spelling))
        case StructType():
            return F.when(
                value.startswith("{"), _parse_nested_record(value, data_type, spelling)
            )
    raise TypeError(f"messages cannot be decoded to {data_type.simpleString()}")


def cast_json_record(
    members: Column, schema: StructType, spelling: JsonEncoding
) -> Column:
    """The ``named_members`` of an object as a struct of ``schema``; null if there was no object."""
    fields = [
        cast_json_value(
            json_values.get_member(members, field.name), field.dataType, spelling
        ).alias(field.name)
        for field in schema
    ]
    return F.when(json_values.is_fully_parsed(members), F.struct(*fields))


def _parse_float(value: Column, spelling: JsonEncoding) -> Column:
    number = F.when(value.rlike(r"^[-\d]"), value)
    if spelling.quoted_non_finite:
        return number.when(value.rlike(_NON_FINITE_PATTERN), F.ltrim(value))
    return number


def _parse_date(value: Column, spelling: JsonEncoding) -> Column:
    from_text = F.when(
        value.rlike(_ISO_DATE_PATTERN + r"\z"), F.ltrim(value).try_cast("date")
    )
    if not spelling.avro_times:
        return from_text
    days = json_values.as_integer(value, "int")
    return from_text.when(
        days.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY), F.date_from_unix_date(days)
    )


def _parse_timestamp(value: Column, spelling: JsonEncoding) -> Column:
    pattern, unit = (
        (_ISO_TIMESTAMP_PATTERN, 1)
        if spelling.avro_times
        else (_ISO_DATE_PATTERN, MICROS_PER_SECOND)
    )
    from_text = F.unix_micros(F.ltrim(value).try_cast("timestamp_ltz"))
    from_number = F.try_multiply(json_values.as_integer(value), F.lit(unit))
    return json_values.let(
        F.when(value.rlike(pattern), from_text).otherwise(from_number),
        lambda micros: F.when(
            micros.between(
                MIN_EPOCH_DAY * MICROS_PER_DAY, (MAX_EPOCH_DAY + 1) * MICROS_PER_DAY - 1
            ),
            F.timestamp_micros(micros),
        ),
    )


def _parse_map(value: Column, data_type: MapType, spelling: JsonEncoding) -> Column:
    def entry(member: Column) -> Column:
        name = json_values.as_text(member["key"])
        return F.struct(
            name, cast_json_value(member["value"], data_type.valueType, spelling)
        )

    return F.map_from_entries(F.transform(json_values.parse_all_members(value), entry))


def _parse_nested_record(
    value: Column, schema: StructType, spelling: JsonEncoding
) -> Column:
    members = json_values.parse_named_members(value, schema.names)
    return json_values.let(
        members, lambda parsed: cast_json_record(parsed, schema, spelling)
    )
