"""Locate and load public tokenizer files."""

import base64
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_WHITESPACE_PROBE_TEXT = " It's  12\tcafés,\nand\r\n's\x0b(3)\x0c\u0301x - y\n\n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors; its size depends on the vocabulary, not on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def parse_rank_file(content: bytes) -> list[bytes]:
    """Return a rank file's tokens in rank order. Each line contains a base64-encoded token and its rank."""
    ranked = sorted(
        (int(rank), base64.b64decode(token))
        for token, rank in map(bytes.split, content.splitlines())
    )
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))) or sum(
        len(token) == 1 for token in tokens
    ) != 256:
        raise ValueError(
            "a rank file must number its tokens from 0 without gaps and hold all 256 single bytes"
        )
    return tokens


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only separates tokens, so that text can be tokenized word by word."""

    def tokenize(text: str) -> list[str]:
        return tokenizer.encode(text, add_special_tokens=False).tokens

    spans_words = any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    per_word_tokens = [
        token for word in _WHITESPACE_PROBE_TEXT.split() for token in tokenize(word)
    ]
    return not spans_words and tokenize(_WHITESPACE_PROBE_TEXT) == per_word_tokens
