"""File-based SQL templates with placeholders for the target table and source batch."""

from __future__ import annotations

import logging
import re
import string
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location, read_config_file
from rowtide.functions.columns import quoted
from rowtide.tables.base import TableName

log = logging.getLogger(__name__)

# Long-form aliases that a template may use for {target} and {source}.
_FULL_TABLE_NAME_PATTERN = re.compile(
    r"`?\{catalogName\}`?\.`?\{dataBaseName\}`?\.`?\{tableName\}`?"
)
_FIXED_VIEW_NAME_PATTERN = re.compile(r"\bglobal_temp\.source_data\b", re.IGNORECASE)

_FIRST_KEYWORD_PATTERN = re.compile(r"(?:\s|--[^\n]*|/\*.*?\*/)*+(\w*)", re.DOTALL)


class TemplateError(ValueError):
    """A template cannot be rendered or run."""


@dataclass(frozen=True)
class SqlTemplate:
    """A single SQL statement with ``{placeholders}``; escape a literal brace by doubling it."""

    text: str
    origin: str = "the template"

    @classmethod
    def from_file(cls, spark: SparkSession, location: Location) -> SqlTemplate:
        return cls(read_config_file(spark, location), str(location))

    @property
    def placeholders(self) -> set[str]:
        try:
            segments = list(string.Formatter().parse(self._normalised))
        except ValueError as error:
            raise TemplateError(f"{self.origin}: {error}") from None
        return {name for _, name, _, _ in segments if name is not None}

    @property
    def verb(self) -> str:
        """The statement's first keyword in upper case, ignoring leading comments."""
        return _FIRST_KEYWORD_PATTERN.match(self.text)[1].upper()

    @property
    def merges(self) -> bool:
        return self.verb == "MERGE" or "outer" in self.placeholders

    def run(self, spark: SparkSession, **params: str) -> DataFrame:
        """Render the template with ``params`` and run it with Spark SQL."""
        if missing := sorted(self.placeholders - set(params)):
            raise TemplateError(
                f"{self.origin} uses {missing}, but only {sorted(params)} are set"
            )
        statement = self._normalised.format(**params)
        log.debug("Running:\n%s", statement)
        try:
            return spark.sql(statement)
        except PySparkException as error:
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            raise TemplateError(
                f"{self.origin} needs a table whose format can change rows, such as Iceberg; for"
                " plain Parquet, write it as an {outer} JOIN on a bucketed table"
            ) from error

    @property
    def _normalised(self) -> str:
        return _FIXED_VIEW_NAME_PATTERN.sub(
            "{source}", _FULL_TABLE_NAME_PATTERN.sub("{target}", self.text)
        )


def build_table_placeholders(table_name: TableName) -> dict[str, str]:
    """Return placeholder values for the qualified table name and its three parts, quoted only if needed."""

    def quote_if_needed(identifier: str) -> str:
        return (
            identifier
            if re.fullmatch(r"\w+", identifier, re.ASCII)
            else quoted(identifier)
        )

    return {
        "target": str(table_name),
        "catalogName": quote_if_needed(table_name.catalog),
        "dataBaseName": ".".join(map(quote_if_needed, table_name.namespace.split("."))),
        "tableName": quote_if_needed(table_name.table),
    }
