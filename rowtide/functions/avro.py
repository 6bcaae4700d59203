"""Convert Avro JSON record schemas to Spark types."""

from __future__ import annotations

import json
from typing import Any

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

# Avro logical and primitive type names mapped to Spark types. Other names fall back to StringType.
LOGICAL_TYPES = {"date": DateType(), "timestamp-micros": TimestampType()}
PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    **LOGICAL_TYPES,
}


class SchemaError(ValueError):
    """Raised for an invalid or unsupported schema file. The message gives the location and cause."""


def parse_schema(text: str) -> StructType:
    """Parse the Avro record schema in ``text`` into a Spark schema."""
    try:
        # Numeric values are unused, so parse ints as floats to avoid Python's int digit limit.
        return _record(
            json.loads(text, parse_int=float, parse_constant=_reject_json_constant),
            "schema",
        )
    except json.JSONDecodeError as error:
        raise SchemaError(f"the file is not JSON: {error}") from None
    except RecursionError:
        raise SchemaError("the schema is nested too deeply") from None


def _reject_json_constant(constant: str) -> None:
    raise SchemaError(f"the file is not JSON: {constant} is no JSON value")


def _part(
    node: Any, name: str, expected_types: type | tuple[type, ...], path: str
) -> Any:
    if not isinstance(node, dict) or not isinstance(node.get(name), expected_types):
        raise SchemaError(f'{path} has no usable "{name}"')
    return node[name]


def _record(node: Any, path: str) -> StructType:
    schema = StructType()
    for position, field in enumerate(_part(node, "fields", list, path), start=1):
        name = _part(field, "name", str, f"field {position} of {path}")
        schema.add(name, *_parse_field_type(field, f"{path}.{name}"))
    return schema


def _parse_field_type(field: dict, path: str) -> tuple[DataType, bool]:
    """Return a field's type and nullability. A union resolves to its first non-null branch."""
    avro_type = _part(field, "type", (str, dict, list), path)
    if not isinstance(avro_type, list):
        return _parse_data_type(avro_type, path), isinstance(avro_type, dict)
    non_null_branches = [branch for branch in avro_type if branch != "null"]
    if not non_null_branches:
        return StringType(), True
    return _parse_data_type(non_null_branches[0], path), len(non_null_branches) < len(
        avro_type
    )


def _parse_data_type(node: Any, path: str) -> DataType:
    match node:
        case str():
            return PRIMITIVE_TYPES.get(node, StringType())
        case {"type": "record"}:
            return _record(node, path)
        case {"type": "array"}:
            return ArrayType(_parse_element_type(node, "items", path))
        case {"type": "map"}:
            return MapType(StringType(), _parse_element_type(node, "values", path))
        case {"logicalType": str(name)} if name in LOGICAL_TYPES:
            return LOGICAL_TYPES[name]
        case list():
            raise SchemaError(f"{path} is a union, which only a field may be")
    raise SchemaError(f"{path} has the unsupported type {json.dumps(node)}")


def _parse_element_type(collection: dict, part: str, path: str) -> DataType:
    return _parse_data_type(
        _part(collection, part, (str, dict, list), path), f"{path}.{part}"
    )
