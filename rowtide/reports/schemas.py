"""Convert a whole collection of schema files at once."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import avro

_REPORT_SCHEMA = "ordinal int, field_name string, sql_type string, nullable boolean, rejection string"

# The converter travels with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(avro)


def describe_table_columns(schema_files: DataFrame) -> DataFrame:
    """One row per ``file_name`` and top-level field of its ``schema_text``.

    A file that cannot be used gives a single row with ``ordinal`` 0 and the reason in
    ``rejection``.
    """

    @F.udtf(returnType=_REPORT_SCHEMA)
    class Fields:
        def eval(self, text: str) -> Iterator[tuple]:
            try:
                for ordinal, field in enumerate(avro.parse_schema(text or ""), start=1):
                    yield ordinal, field.name, field.dataType.simpleString(), field.nullable, None
            except avro.SchemaError as error:
                yield 0, None, None, None, str(error)

    return schema_files.lateralJoin(Fields(F.col("schema_text").outer())).drop(
        "schema_text"
    )
