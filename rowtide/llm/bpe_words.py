"""Normalise and pre-tokenize text as configured in a ``tokenizers`` JSON file."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map each printable byte to its Latin-1 character, and the remaining bytes
# to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

# Default word pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches anything except Latin, Greek, Cyrillic, punctuation, symbols, kana, common Han, Hangul
# and emoji.
_FALLBACK_CHAR_PATTERN = re.compile(
    "[^\x00-\u052f\u1e00-\u2064\u20a0-\u20bf\u2100-\u27bf\u3000-\u30ff\u4e00-\u9fa5"
    "\uac00-\ud7a3\ufe0f\uff01-\uff9f\ufffd\U0001f300-\U0001faff]"
)


def bytes_of(letters: str) -> bytes:
    return letters.translate(_UNICODE_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Apply the normalizer and pre-tokenizer defined in a byte-level tokenizer file.

    The ``tokenizers`` library tracks offsets through both stages, which is slow, so common steps
    are reimplemented in Python. This falls back to the library for other steps, and for texts with
    characters that its Unicode tables and Python's may classify differently.
    """

    def __init__(self, settings: dict, hf_tokenizer: Tokenizer) -> None:
        pre_tokenizers = _steps(settings["pre_tokenizer"], "pretokenizers")
        if not pre_tokenizers or pre_tokenizers[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level vocabularies are supported")
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._steps = [
            _normalizer(step) for step in _steps(settings["normalizer"], "normalizers")
        ]
        self._word = _get_word_pattern(pre_tokenizers) if all(self._steps) else None

    def words(self, text: str) -> list[str] | list[bytes]:
        if self._word is None or _FALLBACK_CHAR_PATTERN.search(text):
            if self._normalizer is not None:
                text = self._normalizer.normalize_str(text)
            return [
                bytes_of(word) for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self._steps:
            text = step(text)
        return self._word.findall(text)


def _steps(config: dict | None, sequence_key: str) -> list[dict]:
    return [] if config is None else config.get(sequence_key, [config])


def _normalizer(step: dict) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The library lowercases per character, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s\s+|[^\S ]").sub, " ")
    return None


def _get_word_pattern(steps: list[dict]) -> regex.Pattern | None:
    match steps:
        case [{"add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    return None
