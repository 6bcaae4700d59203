"""Test that chat windows respect their token budget and that conversations round-trip through them.

All conversations here are synthetic.
"""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm import chat_template
from rowtide.llm.chat import WindowBudget, build_chat_windows, digest_chat_windows
from rowtide.llm.queries import chat_report, read_table
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, generate_text, sha256
from tests.support.compare import assert_same_rows

ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "</s>\n<|assistant|>\n",
    "<|>",
    "<\\/s>",
    "a\\",
    "<",
    "\\\n\\\\",
]
LONG_CONVERSATION = [(1, 0, "system", "Be brief.")]
LONG_CONVERSATION += [
    (1, 10 * i, ["assistant", "user"][i % 2], generate_text(i, i % 9))
    for i in range(1, 48)
]
EDGE_CASE_TURNS = [
    *[(2, i, "assistant", text) for i, text in enumerate(ADVERSARIAL_TEXTS)],
    *[
        (3, i, role, "\U0001f600 é")
        for i, role in enumerate([*ADVERSARIAL_TEXTS, "assistant", "|", ">"])
    ],
    (4, None, None, None),
    (4, 0, "user", "tied"),
    (4, 0, "assistant", "twice"),
    (4, 0, "assistant", "twice"),
    (4, 1, "assistant", ""),
    (5, 0, "system", "alone"),
    (6, 0, "assistant", LONG_TEXT),
    (None, 0, "system", "no id"),
    *[(None, 1, "assistant", "again")] * 40,
]


@pytest.fixture
def turns(frame):
    def create(rows):
        extra_columns = {
            name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, "reason", "number")
        }
        return frame(
            rows, "conv_id long, turn long, role string, text string"
        ).withColumns(extra_columns)

    return create


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        loss_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(60, 2, 30, section_turns=8)]
)
def test_conversations_round_trip(turns, tokenizer, budget, many_partitions):
    rows = LONG_CONVERSATION + EDGE_CASE_TURNS
    report_df = digest_chat_windows(
        build_chat_windows(turns(rows[::-1]), tokenizer, budget)
    )
    assert_same_rows(report_df.drop("formatted_chars"), compute_expected_digests(rows))


@pytest.mark.parametrize("section_turns", [1024, 8])
def test_windows_retain_system_turn_and_mask_history(
    turns, tokenizer, library_tokenizer, section_turns
):
    windows_df = build_chat_windows(
        turns(LONG_CONVERSATION), tokenizer, WindowBudget(150, 2, 90, section_turns)
    )
    rows = windows_df.withColumn(
        "said", chat_template.parse_turns(F.col("formatted"))
    ).collect()
    messages = [(role, text) for _, _, role, text in LONG_CONVERSATION]
    assert len(rows) > 5
    for row in rows:
        assert len(library_tokenizer.encode(row.formatted).ids) == row.n_tokens <= 150
        context = (
            [messages[0], *messages[row.first_turn - 2 : row.first_turn]]
            if row.first_turn
            else []
        )
        assert row.said[: row.n_context] == context
        targets = [
            text for role, text in row.said[row.n_context :] if role == "assistant"
        ]
        assert [row.formatted[start:end] for start, end in row.loss_spans] == targets


@given(st.lists(st.integers(1, 30), min_size=1), st.booleans(), st.integers(1, 80))
def test_spans_cover_each_turn_once_and_fill_budget(
    token_counts, has_system, max_tokens
):
    spans = list(WindowBudget(max_tokens, 3, 20).spans(token_counts, 0, has_system))
    assert [i for _, new_turns in spans for i in new_turns] == list(
        range(len(token_counts))
    )
    for context, new_turns in spans:
        used_tokens = sum(token_counts[i] for i in [*context, *new_turns])
        history = context[has_system:]
        assert len(history) <= 3 and sum(token_counts[i] for i in history) <= 20
        assert (
            used_tokens <= max_tokens or len(context) + len(new_turns) <= 1 + has_system
        )
        assert (
            new_turns.stop == len(token_counts)
            or used_tokens + token_counts[new_turns.stop] > max_tokens
        )


def test_escaping_removes_control_strings_and_round_trips(frame):
    escaped_col = chat_template.escape_text(F.col("text"))
    texts_df = frame([(text,) for text in ADVERSARIAL_TEXTS], "text string")
    rows = texts_df.select(
        "text", escaped_col, chat_template.unescape_text(escaped_col)
    ).collect()
    for text, escaped, unescaped in rows:
        assert unescaped == text
        assert not any(control in escaped for control in chat_template.CONTROL_STRINGS)


def test_empty_input_returns_no_rows(turns):
    assert chat_report(turns([])).collect() == []


def test_sample_conversations_round_trip(spark, sample_dir, sample):
    report_df = chat_report(read_table(spark, sample_dir, "conversations"))
    expected = compute_expected_digests(
        sample("conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(report_df.drop("formatted_chars"), expected)
