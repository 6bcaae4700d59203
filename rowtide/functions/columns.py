"""Expressions over columns whose names come from a schema file and may contain any character."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements without parameter marker support."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_of(names: Iterable[str]) -> Column:
    """Combine the given columns into a struct, which compares field by field with nulls first."""
    return F.expr(f"struct({quote_identifiers(names)})")


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def null_column_names(names: Iterable[str]) -> Column:
    """Return an array listing which of the given columns are null in each row."""
    null_checks = [
        f"IF({quoted(name)} IS NULL, {sql_string_literal(name)}, NULL)"
        for name in names
    ]
    return F.expr(
        f"array_compact(CAST(array({', '.join(null_checks)}) AS ARRAY<STRING>))"
    )


def contains_map_type(field: StructField) -> bool:
    """Check whether ``field`` contains a map at any depth. Spark cannot compare or hash maps."""
    return "map<" in field.dataType.simpleString()


def nullable(data_type: DataType) -> DataType:
    """Return ``data_type`` with all nested fields, elements and map values made nullable."""
    match data_type:
        case StructType():
            return StructType(
                [StructField(f.name, nullable(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(nullable(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, nullable(data_type.valueType))
    return data_type


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. All its columns must exist in ``df``."""
    return df.selectExpr(*map(quoted, schema.names)).to(nullable(schema))
