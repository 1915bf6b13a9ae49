"""Tests that the plain-word fast path matches the full tokenizer with fewer calls. All words are synthetic."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from barrelcast.llm import plain_words, token_files
from barrelcast.llm.vocabularies import load_tokenizer


def assert_ids_match_reference(tokenizer_json: bytes, texts: list[bytes]) -> None:
    tokenizer = load_tokenizer(tokenizer_json)
    packed_ids = token_files._get_batch_encoder.__wrapped__(tokenizer_json)(texts)
    expected = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        np.frombuffer(ids, token_files.ID_TYPE).tolist() for ids in packed_ids
    ] == expected


def test_encodes_word_once_regardless_of_case_and_punctuation(
    word_tokenizer, monkeypatch
):
    encoder_calls = []

    def make_spy_encoder(tokenizer):
        encode = plain_words.letter_encoder(tokenizer)
        return lambda word: encoder_calls.append(word) or encode(word)

    monkeypatch.setattr(token_files, "letter_encoder", make_spy_encoder)
    assert_ids_match_reference(
        Path(word_tokenizer).read_bytes(), ["Élan élan, ÉLAN. élan Élan,".encode()]
    )
    assert sorted(encoder_calls) == [",", ".", "élan"]


def test_character_and_suffix_combinations_match_reference(word_tokenizer):
    suffixes = [
        "",
        "Ab",
        ",",
        "'",
        "'S",
        "12.",
        "̌",
        " x",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\x00",
        "≮",
    ]
    words = [
        "".join(parts).encode()
        for parts in product(["", "Q"], map(chr, range(0x480)), suffixes)
    ]
    # The last texts are deliberately not valid UTF-8.
    assert_ids_match_reference(
        Path(word_tokenizer).read_bytes(),
        [*words, b"", b"ab\xff", b"\xc3 ab,\xc3", b"\xc1\x81"],
    )


@pytest.mark.parametrize("change", ["keeps_case", "added_word"])
def test_unsupported_tokenizers_fall_back_to_slow_path(word_tokenizer, change):
    tokenizer_config = json.loads(Path(word_tokenizer).read_bytes())
    if change == "keeps_case":
        tokenizer_config["normalizer"]["normalizers"].pop()
    else:
        tokenizer_config["added_tokens"][0]["content"] = "Word,"
    assert_ids_match_reference(
        json.dumps(tokenizer_config).encode(), [b"Word, word WORD."]
    )
