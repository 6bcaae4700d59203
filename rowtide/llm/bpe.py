"""Encode text to byte-level BPE token ids, and decode token ids to text.

Results match the ``tokenizers`` library with post-processing, truncation and padding disabled and
special tokens kept. No shuffle is needed. Words are deduplicated within each slice of texts, so
merges are applied once per distinct word.

Null and empty texts produce no tokens. Texts and words of any length are encoded in full. Duplicate
rows are preserved, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.files import read_config_file
from rowtide.llm.batches import map_texts, lengths_to_offsets, slice_by_size
from rowtide.llm.bpe_merges import MergeTable
from rowtide.llm.bpe_words import BYTE_TO_UNICODE, PreTokenizer, bytes_of

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# This byte never occurs in UTF-8, so it distinguishes a special token from a word with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"


class BpeTokenizer:
    """A tokenizer built from the contents of a ``tokenizers`` JSON file. It is pickled with tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE])
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in BYTE_TO_UNICODE]
        )
        self._splitter = PreTokenizer(config, Tokenizer.from_str(tokenizer_json))

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._special_words = pa.array(
            [_SPECIAL_TOKEN_MARKER + text.encode() for text in special_tokens],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [[i] for i in special_tokens.values()], pa.list_(pa.int32())
        )

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        token_to_bytes, self._joint = (
            (bytes_of, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            i: token_to_bytes(token)
            for token, i in vocab.items()
            if token not in special_tokens
        }
        id_to_bytes |= {i: token.encode() for token, i in special_tokens.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = [
            pa.array(self._words(text), pa.binary()) for text in texts.to_pylist()
        ]
        dict_encoded = (
            pa.chunked_array(words_per_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = lengths_to_offsets([len(words) for words in words_per_text])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens_per_text = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        texts = pc.binary_join(tokens_per_text, self._joint)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str | bytes]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            words += (
                [_SPECIAL_TOKEN_MARKER + part.encode()]
                if i % 2
                else self._splitter.words(part)
            )
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self._byte_ids[word_bytes]
        last_byte_indices = offsets[1:][lengths > 0] - 1
        symbols[last_byte_indices] = self._last_byte_ids[word_bytes[last_byte_indices]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        special_ids = self._special_ids.take(pc.index_in(words, self._special_words))
        return pc.coalesce(
            special_ids, pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))
        )


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> BpeTokenizer:
    """Load the tokenizer file ``name`` from a local or remote ``folder`` (default ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return BpeTokenizer(read_config_file(spark, f"{folder}/{name}"))


def encode(text: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Encode ``text`` as an array of integer token ids."""
    return map_texts(text, tokenizer.encode, "array<int>")


def decode(token_ids: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Decode an array of ``token_ids`` to text. A null array decodes to an empty string."""

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                4 * batch.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            ):
                yield tokenizer.decode(batch[row_slice])

    return decode_udf(token_ids)


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text for each row, in a single pass."""

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        columns = [token_ids, tokenizer.decode(token_ids)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result_col = map_texts(
        "text", round_trip, "struct<token_ids: array<int>, decoded: string>"
    )
    return docs.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or decoder and decoder["type"] != "ByteLevel":
        raise ValueError(
            "only BPE models with a byte-level decoder, or none, are supported"
        )
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
