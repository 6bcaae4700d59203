"""Format conversations as training windows that fit a token budget.

Windows are ranges of whole turns, selected using prefix sums of per-turn token counts. Every window
after the first repeats the system turn and some recent history as *context*. The loss mask covers
only assistant text outside the context, so each assistant turn is a training target exactly once.

Turns are shuffled once, into *sections* with a bounded number of turns. Most conversations fit in
one section. Longer ones are numbered across tasks and split into sections with their own context.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.llm import chat_template as template
from rowtide.llm.batches import slice_by_size
from rowtide.llm.bpe import BpeTokenizer
from rowtide.llm.joins import BitmapFilter
from rowtide.llm.prefix_sums import with_prefix_sum
from rowtide.llm.texts import null_to_empty, sha256
from rowtide.plans.staging import stored

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = """first_turn long, n_context int, n_tokens long, whole boolean, formatted string,
    loss_spans array<struct<start: int, end: int>>"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
# Reason codes for including a turn in a section. They also define the sort order within it.
_RETAINED, _HISTORY, _OWN = range(3)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the total ``tokens`` in a window and on the history it repeats.

    Windows never cross a multiple of ``section_turns``, which caps the turns held in memory.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "a window needs tokens, and a section more turns than the history"
            )

    def spans(
        self, token_counts: Sequence[int], start: int, has_system: bool
    ) -> Iterator[tuple[list, range]]:
        """Yield the indices of each window's context and new turns, beginning at ``start``."""
        prefix_sums = [0, *accumulate(token_counts)]
        while start < len(token_counts):
            retained = [0] if has_system and start else []
            capacity = self.tokens - prefix_sums[len(retained)]
            history_budget = min(self.history_tokens, capacity - token_counts[start])
            min_start = bisect_left(prefix_sums, prefix_sums[start] - history_budget)
            history_start = min(
                start, max(len(retained), start - self.history_turns, min_start)
            )
            max_end = (
                bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1
            )
            # Always advance by at least one turn, and avoid a window with only the system turn.
            end = min(len(token_counts), max(max_end, start + 1, 1 + has_system))
            yield [*retained, *range(history_start, start)], range(start, end)
            start = end


def build_chat_windows(
    turns: DataFrame, tokenizer: BpeTokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build one row per training window from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row has ``conv_id``, the ``formatted`` text, ``n_tokens`` and ``loss_spans`` (code point
    offsets, end-exclusive). The first ``n_context`` turns are repeated context, and ``first_turn``
    is the index of the first new turn. If ``whole`` is true, the conversation has no other window.

    A system turn is recognised only as the first turn. Turns are never truncated or dropped, so a
    window exceeds the budget if one turn plus the system turn does. Null roles and texts are
    treated as empty, rows with a null ``conv_id`` form one conversation, and a null ``turn`` sorts
    first. Ties are broken by role and text, and duplicate rows are kept as separate turns. Other
    columns are ignored, and empty input produces no windows.
    """
    clean_cols = [
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("reason", "turn", "role", "text"))
    )
    rendered = F.transform(
        "turns", lambda turn: template.render_turn(turn["role"], turn["text"])
    )
    sections = (
        _assign_sections(turns.select("conv_id", "turn", *clean_cols), budget)
        .groupBy("conv_id", "section")
        .agg(
            sorted_turns.alias("turns"),
            F.sum(F.octet_length("text") + 32).alias("bytes"),
        )
        .select(
            "conv_id",
            "section",
            "bytes",
            "turns.reason",
            "turns.role",
            rendered.alias("piece"),
        )
    )
    schema = _schema_with_conv_id(turns, _WINDOW_SCHEMA)

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["bytes"].to_numpy())
        )
        for chunk in chunks:
            counts = iter(
                tokenizer.encode(chunk["piece"].flatten()).value_lengths().to_pylist()
            )
            windows = [
                window
                for section in chunk.to_pylist()
                for window in _build_section_windows(
                    section, [next(counts) for _ in section["piece"]], budget
                )
            ]
            yield pa.RecordBatch.from_pylist(windows, to_arrow_schema(schema))

    return sections.mapInArrow(split_into_windows, schema)


def digest_chat_windows(windows: DataFrame) -> DataFrame:
    """Parse ``windows`` back into turns and checksum each conversation to detect data loss.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, and
    ``formatted_chars`` is the total length of all windows. Single-window conversations are hashed
    before the shuffle. Hashing is order-dependent, so the windows of other conversations are
    shuffled to one partition, sorted and streamed.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.format_string("%s\n%s\n", turn["role"], turn["text"])

    def extract_span(span: Column) -> Column:
        return F.substr("formatted", span["start"] + 1, span["end"] - span["start"])

    def hash_if_whole(name: str) -> Column:
        return F.when(F.col("whole"), sha256(F.col(name))).otherwise(F.col(name))

    turns = F.filter(
        template.parse_turns(F.col("formatted")), lambda _, i: i >= F.col("n_context")
    )
    parsed = windows.withColumn("turns", turns).select(
        "conv_id",
        "first_turn",
        "whole",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("lines"),
        template.unescape_text(
            F.array_join(F.transform("loss_spans", extract_span), "")
        ).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    schema = _schema_with_conv_id(windows, _DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))

    return (
        parsed.withColumn("loss_chars", F.length("loss"))
        .withColumns({name: hash_if_whole(name) for name in ("lines", "loss")})
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_partition, schema)
    )


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``section`` and ``reason`` columns, copying context turns into later sections."""

    def with_section(df: DataFrame, section_expr: str, reason: int) -> DataFrame:
        return df.selectExpr(
            *turns.columns, f"{section_expr} AS section", f"{reason} AS reason"
        )

    size = budget.section_turns
    long_filter = BitmapFilter(
        turns.groupBy("conv_id").count().where(F.col("count") > size).select("conv_id")
    )
    if long_filter.is_empty():
        return with_section(turns, "0L", _OWN)

    long_df, short_df = long_filter.split(turns, "conv_id")
    # Use the partition ID as the final tie-breaker so even identical rows spread across blocks.
    long_df = long_df.withColumn("task", F.spark_partition_id())
    order_by = ["turn", "role", "text", "task"]
    store = partial(stored, purpose="long_conversations")
    long_df = with_prefix_sum(long_df, "conv_id", order_by, F.lit(1), "number", store)
    history = long_df.where(f"number % {size} >= {size - budget.history_turns}")
    later_sections = long_df.where(f"number > 0 AND number % {size} = 0")
    later_sections = later_sections.selectExpr(
        "conv_id AS continued", f"number DIV {size} AS later"
    )
    system_turns = long_df.where((F.col("number") == 0) & (F.col("role") == SYSTEM))
    return (
        with_section(short_df, "0L", _OWN)
        .union(with_section(long_df, f"number DIV {size}", _OWN))
        .union(with_section(history, f"number DIV {size} + 1", _HISTORY))
        .union(
            with_section(
                system_turns.join(later_sections, F.expr("conv_id <=> continued")),
                "later",
                _RETAINED,
            )
        )
    )


def _build_section_windows(
    section: dict, token_counts: list[int], budget: WindowBudget
) -> Iterator[dict]:
    reasons = section["reason"]
    roles = section["role"]
    rendered = section["piece"]
    is_first_section = section["section"] == 0
    n_copied = bisect_left(reasons, _OWN)
    has_system = roles[0] == SYSTEM if is_first_section else reasons[0] == _RETAINED
    header_len = len(template.ROLE_START + ASSISTANT + template.ROLE_END)
    for context, new_turns in budget.spans(token_counts, n_copied, has_system):
        indices = [*context, *new_turns]
        end_offsets = dict(zip(indices, accumulate(len(rendered[i]) for i in indices)))
        yield {
            "conv_id": section["conv_id"],
            "first_turn": section["section"] * budget.section_turns
            + new_turns.start
            - n_copied,
            "n_context": len(context),
            "n_tokens": sum(token_counts[i] for i in indices),
            "whole": is_first_section
            and len(new_turns) == len(rendered) < budget.section_turns,
            "formatted": "".join(rendered[i] for i in indices),
            "loss_spans": [
                (
                    end_offsets[i] - len(rendered[i]) + header_len,
                    end_offsets[i] - len(template.TURN_END),
                )
                for i in new_turns
                if roles[i] == ASSISTANT
            ],
        }


def _digest_conversation(conv_id: object, windows: Iterator[dict]) -> dict:
    totals = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        for name in ("n_turns", "loss_chars", "formatted_chars"):
            totals[name] += window[name]
        if window["whole"]:
            return totals | {
                "turns_sha256": window["lines"],
                "loss_sha256": window["loss"],
            }
        turns_hash.update(window["lines"].encode())
        loss_hash.update(window["loss"].encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _schema_with_conv_id(df: DataFrame, ddl: str) -> StructType:
    conv_id_field = StructField("conv_id", df.select("conv_id").schema[0].dataType)
    return StructType([conv_id_field, *StructType.fromDDL(ddl)])
