"""Tokenizer fast path for words made of plain letters, with optional trailing punctuation.

A tokenizer spends most of its time on normalization and pre-tokenization, where it tracks the
offset of every byte. When these steps only lowercase a run of letters, the run can be passed
directly to the tokenizer's model, and `Word`, `word` and `word,` share a single model call.
"""

import json
import re
import string
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin and Cyrillic letters that never combine with adjacent characters and that lowercase to a single letter.
_CODE_POINTS = (*range(0x180), *range(0x400, 0x460))
_LETTERS = "".join(
    letter
    for letter in map(chr, _CODE_POINTS)
    if letter.isalpha() and len(letter.lower()) == 1
)
_PUNCTUATION_AND_DIGITS = string.punctuation + string.digits

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def isolates_letters(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is known to lowercase plain letters and encode them separately from any suffix."""
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            token["content"][0] in _PUNCTUATION_AND_DIGITS and not token["single_word"]
            for token in config["added_tokens"]
        )
    )


def split_off_letters(words: pa.Array) -> list[pa.Array]:
    """Split each plain word into its lowercased letters and a suffix. Other words go entirely into the suffix."""
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:][:digit:]]*$")
    plain_words = pc.if_else(is_plain, words, "")
    return [
        pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION_AND_DIGITS)),
        pc.if_else(is_plain, pc.utf8_ltrim(plain_words, _LETTERS), words),
    ]


def letter_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int] | None]:
    """Return a function that maps words of plain lowercase letters to token ids, and any other word to None."""
    lowercase_letters = _LETTERS.lower()
    byte_level_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in lowercase_letters
    }
    is_plain_lowercase = re.compile(f"[{lowercase_letters}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int] | None:
        if not is_plain_lowercase(word):
            return None
        return [
            token.id
            for token in tokenize(
                word if word.isascii() else word.translate(byte_level_table)
            )
        ]

    return encode
