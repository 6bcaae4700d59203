r"""Render and parse chat turns in the format ``<|role|>``, newline, text, ``</s>``.

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of each control string, as in ``<\/s>``. This prevents message content from injecting a
turn boundary, both in this format and in the common ``[INST]`` format.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_ESCAPE_PATTERN = rf"\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))})."


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def render_turn(role: Column, text: Column) -> Column:
    delimiters = [F.lit(delimiter) for delimiter in (ROLE_START, ROLE_END, TURN_END)]
    return F.concat(
        delimiters[0],
        escape_text(role),
        delimiters[1],
        escape_text(text),
        delimiters[2],
    )


def parse_turns(formatted: Column) -> Column:
    """Parse concatenated rendered turns into an array of ``role`` and ``text`` structs."""

    def parse_turn(rendered: Column) -> Column:
        parts = F.split(
            F.substr(rendered, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape_text(parts[0]).alias("role"), unescape_text(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )
