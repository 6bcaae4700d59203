"""Test BPE encoding and decoding against ``tokenizers``, and merges against a naive implementation."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.batches import lengths_to_offsets
from rowtide.llm.bpe import (
    BpeTokenizer,
    decode,
    encode,
    load_tokenizer,
    encode_and_decode,
)
from rowtide.llm.bpe_merges import MergeTable
from rowtide.llm.queries import TOKENIZER_FILE, token_report
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, get_executed_plan, sha256
from tests.support.compare import assert_same_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"

TEXTS = [
    "It's WE'LL don't 'tis !'s 1234 ½²",
    "a<|endoftext|> b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ e\u0301 ﬁ \u212b",
    "!\x1c! a\x85b\u2003c\u180ed  \n\n e ",
    "日本語 한국어 हिन्दी \U00011935\U00011930 \U0001f9d1\u200d\U0001f680",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "thethe" * 3000,
]


def definition(filename):
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, BYTE_BPE_FILE])
def agrees_on(request):
    tokenizer_json = definition(request.param)
    tokenizer = BpeTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(texts):
        expected_ids = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        encoded = tokenizer.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == expected_ids
        assert tokenizer.decode(encoded).to_pylist() == reference.decode_batch(
            expected_ids, False
        )

    return assert_matches_reference


def test_matches_reference_on_edge_case_texts(agrees_on):
    agrees_on(TEXTS)


def test_matches_reference_on_basic_multilingual_plane(agrees_on):
    chars = (
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    agrees_on([f"A{char}b {char}\u0323\u0301!" for char in chars])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text()))
def test_matches_reference_on_arbitrary_texts(agrees_on, texts):
    agrees_on(texts)


@pytest.mark.parametrize("n_words", [5, 2000])
def test_merges_leftmost_lowest_rank_pair_first(n_words):
    rng, rules = random.Random(n_words), {}
    while len(rules) < 25:
        rules.setdefault(
            tuple(rng.choices(range(3 + len(rules) // 3), k=2)), 3 + len(rules)
        )
    words = [rng.choices(range(3), k=rng.randint(0, 40)) for _ in range(n_words)]

    def apply_naive_merges(word):
        while candidates := [
            (rules[pair], i) for i, pair in enumerate(pairwise(word)) if pair in rules
        ]:
            token, index = min(candidates)
            word = [*word[:index], token, *word[index + 2 :]]
        return word

    merge_table = MergeTable([(*pair, token) for pair, token in rules.items()])
    tokens, offsets = merge_table.apply(
        np.array(sum(words, [])), lengths_to_offsets(list(map(len, words)))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(apply_naive_merges, words)
    )


def test_handles_edge_case_documents(docs, tokenizer, library_tokenizer):
    rows = encode_and_decode(docs(EDGE_CASE_DOCUMENTS), tokenizer).collect()
    expected_ids = [
        library_tokenizer.encode(text or "").ids for _, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, tuple(tokens), library_tokenizer.decode(tokens, False))
        for (doc_id, _), tokens in zip(EDGE_CASE_DOCUMENTS, expected_ids)
    ]
    assert_same_rows(
        [(doc_id, tuple(tokens), decoded) for doc_id, tokens, decoded in rows], expected
    )
    assert encode_and_decode(docs([]), tokenizer).collect() == []


def test_byte_level_bpe_round_trips_text(spark, docs):
    tokenizer = load_tokenizer(spark, BYTE_BPE_FILE)
    df = docs(enumerate(TEXTS)).select(
        "text", decode(encode("text", tokenizer), tokenizer)
    )
    assert all(text == decoded for text, decoded in df.collect())


def test_decode_skips_null_and_unknown_ids(frame, tokenizer):
    df = frame([(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>")
    assert_same_rows(df.select(decode("ids", tokenizer)), [("",), ("",), ('! "',)])


def test_rejects_unsupported_tokenizer_options():
    config = json.loads(definition(TOKENIZER_FILE))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(json.dumps(config))


def test_token_report_matches_reference(spark, sample_dir, sample, library_tokenizer):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    report_df = token_report(spark, sample_dir)
    assert_same_rows(report_df, expected)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and get_executed_plan(report_df).count("per_text(") == 1
    )
