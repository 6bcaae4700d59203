"""SQL ``MERGE`` semantics, implemented both as a statement and as a DataFrame join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.functions.columns import conform_to_schema, contains_map_type, quoted
from rowtide.operators.per_key import keyed, keyless

# Column that records the action applied to each row of a merge result.
ACTION_COL = "merge_action"
KEEP = "keep"
INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
DELETE = "delete"
ACTIONS = (KEEP, INSERT, UPDATE, UNCHANGED, DELETE)

_SALT_COL = "_lane"


class AmbiguousMatchError(ValueError):
    """Multiple source rows match the same target row, so the merge result is ambiguous."""


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a write operation.

    ``changed`` is ``updated`` excluding the rows known to be no-op updates. ``returned`` is the
    row count of a read-only statement.
    """

    inserted: int = 0
    updated: int = 0
    changed: int = 0
    deleted: int = 0
    returned: int = 0

    @property
    def affected(self) -> int:
        return self.inserted + self.updated + self.deleted + self.returned


@dataclass(frozen=True)
class MergeSource:
    """The source of a merge, split by whether its rows need to be matched against the target.

    :param keyed: rows to match against the target; their key columns are all non-null.
    :param new: rows that are always treated as unmatched, such as those with a null key.
    :param unique: whether the caller guarantees unique keys in ``keyed``; skips the duplicate check.
    :param unreduced: the rows that ``keyed`` is aggregated from, which are cheaper to scan
        for its keys.
    """

    keyed: DataFrame
    new: DataFrame | None = None
    unique: bool = False
    unreduced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], unique: bool = False
    ) -> MergeSource:
        return cls(keyed(df, keys), keyless(df, keys), unique)

    def all_rows(self) -> DataFrame:
        return self.new_and(self.keyed)

    def in_lanes(self) -> DataFrame:
        """Return all rows with a salt column for the join on :func:`salt_match_condition`.

        A ``MERGE`` statement shuffles its source by key, which sends all null keys to one task.
        To avoid that skew, each new row is salted with an odd hash of its values, so new rows are
        spread across all tasks and never match. Keyed rows have salt 0.
        """
        keyed_df = self.keyed.withColumn(_SALT_COL, F.lit(0).cast("long"))
        if self.new is None:
            return keyed_df
        hash_cols = [
            quoted(field.name)
            for field in self.new.schema
            if not contains_map_type(field)
        ]
        return keyed_df.unionByName(
            self.new.withColumn(_SALT_COL, F.xxhash64(*hash_cols).bitwiseOR(1))
        )

    def new_and(self, df: DataFrame) -> DataFrame:
        """Return the union of ``df`` and the new rows, if any."""
        return df if self.new is None else df.unionByName(self.new)


@dataclass(frozen=True)
class MergeSpec:
    """Rules for applying source rows (``s``) to the target rows (``t``) with the same key.

    The default is an upsert: a matched target row takes every source value, including nulls, and
    an unmatched source row is inserted. Null keys never match, and target rows with duplicate keys
    are handled independently. The conditions are SQL expressions.

    :param update_if: condition on ``t`` and ``s`` for updating a matched row.
    :param delete_if: condition for deleting a matched row; evaluated before ``update_if``.
    :param insert_if: condition on ``s`` for inserting an unmatched row.
    :param update_columns: the columns to update; defaults to all source columns.
    """

    keys: Sequence[str]
    update_if: str = "true"
    delete_if: str = "false"
    insert_if: str = "true"
    update_columns: Sequence[str] | None = None

    def statement(self, table: str, source: str, columns: Sequence[str]) -> str:
        """Build a ``MERGE INTO`` over the shared ``columns`` for a :meth:`MergeSource.in_lanes` source."""
        quoted_cols = [quoted(name) for name in columns]
        assignments = ", ".join(
            f"t.{quoted(n)} = s.{quoted(n)}" for n in columns if self._updates(n)
        )
        clauses = [
            f"MERGE INTO {table} AS t",
            f"USING {source} AS s ON {key_match_condition(self.keys)} AND {salt_match_condition(self.keys)}",
        ]
        if self.delete_if != "false":
            clauses.append(f"WHEN MATCHED AND ({self.delete_if}) THEN DELETE")
        if assignments:
            clauses.append(
                f"WHEN MATCHED AND ({self.update_if}) THEN UPDATE SET {assignments}"
            )
        clauses.append(
            f"WHEN NOT MATCHED AND ({self.insert_if}) THEN INSERT ({', '.join(quoted_cols)})"
            f" VALUES ({', '.join('s.' + name for name in quoted_cols)})"
        )
        return "\n".join(clauses)

    def join(self, target: DataFrame, source: DataFrame, how: str) -> DataFrame:
        """Outer join target and source, returning ``merge_action`` and the target columns for each row.

        Target keys must be non-null; ``merge_join`` ensures this and chooses ``how``.
        """
        shared_fields = [
            field for field in target.schema if field.name in source.columns
        ]
        return (
            target.alias("t")
            .join(source.alias("s"), F.expr(key_match_condition(self.keys)), how)
            .filter(f"t.{quoted(self.keys[0])} IS NOT NULL OR ({self.insert_if})")
            .withColumn(ACTION_COL, F.expr(self._action(shared_fields)))
            .selectExpr(
                ACTION_COL,
                *[self._value(f.name, f in shared_fields) for f in target.schema],
            )
        )

    def _updates(self, name: str) -> bool:
        return (
            name not in self.keys
            if self.update_columns is None
            else name in self.update_columns
        )

    def _action(self, shared_fields: Sequence[StructField]) -> str:
        key = quoted(self.keys[0])
        equality_checks = [
            _value_match_condition(field)
            for field in shared_fields
            if self._updates(field.name)
        ]
        return f"""
            CASE WHEN t.{key} IS NULL THEN '{INSERT}'
                 WHEN s.{key} IS NULL THEN '{KEEP}'
                 WHEN {self.delete_if} THEN '{DELETE}'
                 WHEN ({self.update_if}) IS NOT TRUE THEN '{KEEP}'
                 WHEN {" AND ".join(equality_checks) or "true"} THEN '{UNCHANGED}'
                 ELSE '{UPDATE}' END"""

    def _value(self, name: str, is_in_source: bool) -> str:
        column = quoted(name)
        if not is_in_source:
            return f"t.{column}"
        action_check = f"!= '{KEEP}'" if self._updates(name) else f"= '{INSERT}'"
        return f"IF({ACTION_COL} {action_check}, s.{column}, t.{column}) AS {column}"


def key_match_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"t.{quoted(key)} = s.{quoted(key)}" for key in keys)


def salt_match_condition(keys: Sequence[str]) -> str:
    """Build the condition that ``s`` has salt 0. It references ``t`` so Spark uses it as a join key."""
    return (
        f"s.{_SALT_COL} = IF(t.{quoted(keys[0])} IS NULL, 2L, 0L)" if keys else "true"
    )


def not_older_condition(version_cols: Sequence[str]) -> str:
    """Build the condition ``s >= t`` over ``version_cols``; nulls sort first."""
    source, target = (
        ", ".join(f"{side}.{quoted(n)}" for n in version_cols) for side in "st"
    )
    return f"struct({source}) >= struct({target})"


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``."""
    target_keys_df = keyed(target, keys).select(*map(quoted, keys)).distinct()
    return source.join(target_keys_df, list(keys), "left_anti")


def build_change_feed(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes an upsert would make: inserts, plus before and after images of changed rows.

    Source keys must be unique. The images come from an inner join, which adaptive execution can
    split if the target keys are skewed.
    """
    changes = MergeSource.of(conform_to_schema(source, target.schema), keys)

    def build_row_image(change_type: str, side: str) -> str:
        return f"struct('{change_type}' AS change_type, {side}.*)"

    updates_df = (
        target.alias("t")
        .join(changes.keyed.alias("s"), F.expr(key_match_condition(keys)))
        .filter(f"NOT ({' AND '.join(map(_value_match_condition, target.schema))})")
        .selectExpr(
            f"inline(array({build_row_image('update_before', 't')}, {build_row_image('update_after', 's')}))"
        )
    )
    inserts_df = changes.new_and(find_unmatched_rows(changes.keyed, target, keys))
    return updates_df.unionByName(inserts_df.withColumn("change_type", F.lit(INSERT)))


def _value_match_condition(field: StructField) -> str:
    target = f"t.{quoted(field.name)}"
    source = f"s.{quoted(field.name)}"
    return (
        f"to_json({target}) <=> to_json({source})"
        if contains_map_type(field)
        else f"{target} <=> {source}"
    )
