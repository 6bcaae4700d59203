"""Reference implementation of JSON decoding and schema conversion, using Python's json module."""

import json
import re
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

EMPLOYEE_FIELDS = {
    "emp_id": "string",
    "employee_name": "string",
    "department": "string",
    "state": "string",
    "salary": "int",
    "age": "int",
    "bonus": "int",
    "ts": "bigint",
}
TIMESHEET_FIELDS = {
    "emp_id": "string",
    "work_date": "days",
    "clock_in": "micros",
    "minutes_worked": "int",
}
PROFILE_FIELDS = {
    "emp_id": "string",
    "badge": "string",
    "active": "boolean",
    "fte": "float",
    "rating": "double",
    "hired_on": "date",
    "updated_at": "seconds",
    "address": {
        "city": "string",
        "postcode": "string",
        "geo": {"lat": "double", "lon": "double"},
    },
    "skills": ("array", "string"),
    "allowances": ("map", "int"),
}

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"


def parse_json_object(payload):
    """Return the payload's first JSON value if it is an object, otherwise None."""
    text = (payload or b"").decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        value, _ = json.JSONDecoder(parse_float=Decimal).raw_decode(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(payload, fields):
    return convert(parse_json_object(payload) or {}, fields)


def matches_type(value, data_type):
    limit = 2**31 if data_type == "int" else 2**63
    return type(value) is int and -limit <= value < limit


def is_number(value):
    return type(value) in (int, Decimal)


def convert(value, data_type):
    if value is None:
        return None
    match data_type:
        case dict() if isinstance(value, dict):
            return {
                name: convert(value.get(name), field_type)
                for name, field_type in data_type.items()
            }
        case ("array", element_type) if isinstance(value, list):
            return [convert(item, element_type) for item in value]
        case ("map", value_type) if isinstance(value, dict):
            return {name: convert(item, value_type) for name, item in value.items()}
        case "string" if isinstance(value, str):
            return value
        case "string":
            return json.dumps(
                value, separators=(",", ":"), ensure_ascii=False, default=float
            )
        case "int" | "bigint" if matches_type(value, data_type):
            return value
        case "double" if is_number(value):
            return float(value)
        case "float" if is_number(value):
            return struct.unpack("f", struct.pack("f", value))[0]
        case "boolean" if isinstance(value, bool):
            return value
        case "date" | "days" | "seconds" | "micros":
            try:
                return _convert_temporal(value, data_type)
            except (ValueError, OverflowError):
                return None
    return None


def _convert_temporal(value, data_type):
    if data_type in ("date", "days"):
        if data_type == "days" and type(value) is int:
            return EPOCH.date() + timedelta(days=value)
        if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII):
            return date.fromisoformat(value)
    elif type(value) is int:
        return EPOCH + timedelta(
            microseconds=value * (1 if data_type == "micros" else 10**6)
        )
    elif isinstance(value, str) and re.fullmatch(_TIMESTAMP_PATTERN, value, re.ASCII):
        return datetime.fromisoformat(value).astimezone(UTC)
    return None


def schema_columns(schema_text):
    """Return ``(name, SQL type, nullable)`` per field, or None if the schema cannot be parsed."""
    try:
        return _fields(json.loads(schema_text))
    except (ValueError, KeyError, TypeError, AttributeError):
        return None


def _fields(record_schema):
    columns = []
    for field in record_schema["fields"]:
        avro_type = field["type"]
        nullable = not isinstance(avro_type, str)
        if isinstance(avro_type, list):
            non_null_types = [branch for branch in avro_type if branch != "null"]
            nullable = "null" in avro_type or not non_null_types
            avro_type = non_null_types[0] if non_null_types else "string"
        columns.append((field["name"], _to_sql_type(avro_type), nullable))
    return columns


def _to_sql_type(avro_type):
    if isinstance(avro_type, str):
        default_type = (
            avro_type
            if avro_type in ("int", "float", "double", "boolean", "date")
            else "string"
        )
        return {"long": "bigint", "timestamp-micros": "timestamp"}.get(
            avro_type, default_type
        )
    if avro_type.get("type") == "record":
        return (
            "struct<"
            + ",".join(f"{name}:{sql_type}" for name, sql_type, _ in _fields(avro_type))
            + ">"
        )
    if avro_type.get("type") == "array":
        return f"array<{_to_sql_type(avro_type['items'])}>"
    if avro_type.get("type") == "map":
        return f"map<string,{_to_sql_type(avro_type['values'])}>"
    return {"timestamp-micros": "timestamp", "date": "date"}[avro_type["logicalType"]]
