"""Byte-level BPE using a SentencePiece model built from a rank file instead of trained.

SentencePiece BPE merges the adjacent pair whose concatenation has the highest score, so scoring
each token by its negative rank is equivalent to merging by rank. SentencePiece operates on
characters, so every byte is mapped to one printable character and all normalisation is disabled.
"""

import struct
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelcast.llm.documents import doc_id, encode_utf8
from barrelcast.llm.memos import MemoCache
from barrelcast.llm.tasks import Rows, map_rows
from barrelcast.llm.vocabularies import broadcast_file, parse_rank_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Pre-tokenization pattern used to train GPT-2 style vocabularies. Tokens never cross pre-token boundaries."""

_NOT_LATIN = regex.compile(r"[^\x00-\u024f]+")

# Map byte b to the letter U+0100 + b. This range has no whitespace or control characters.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` per document, plus the round-tripped `decoded` bytes if requested.

    Special token strings are encoded as ordinary text. Texts are never truncated, and null or empty
    text produces no token ids. Rows are encoded independently without a shuffle, so null document
    ids and duplicate rows are preserved. Empty input returns no rows.
    """
    ranks_broadcast = broadcast_file(docs.sparkSession, ranks_path)

    def encode_rows(rows: Rows) -> Rows:
        codec = _get_codec(ranks_broadcast.value, pattern)
        for document_id, text in rows:
            ids = codec.encode(text.decode(errors="replace"))
            yield (
                (document_id, ids, codec.decode(ids))
                if with_decoded
                else (document_id, ids)
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_rows(
        docs.select(doc_id(), encode_utf8().alias("text")), encode_rows, schema
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and `decoded` bytes per row. Null `ids` decode to empty bytes; unknown ids raise an error."""
    ranks_broadcast = broadcast_file(encoded_df.sparkSession, ranks_path)

    def decode_rows(rows: Rows) -> Rows:
        codec = _get_codec(ranks_broadcast.value, SPLIT_PATTERN)
        return (
            (document_id, codec.decode(np.array(ids or [], np.int32)))
            for document_id, ids in rows
        )

    return map_rows(
        encoded_df.select(doc_id(), F.col("ids")),
        decode_rows,
        "doc_id long, decoded binary",
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece model with token ranks as ids, appending the required `<unk>` piece last."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = (
        _encode_protobuf_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(
            _MODEL_NORMALIZER,
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


class ByteCodec:
    """Encodes text to token ids (ranks) and decodes token ids to bytes."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=serialize_model(tokens)
        )
        self._pattern = regex.compile(pattern)
        self._slow_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        self._packed_ids = MemoCache(self._encode_pre_token)
        pieces = self._model.id_to_piece(list(range(len(tokens))))
        self._bytes = pa.array(
            [piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def encode(self, text: str) -> np.ndarray:
        """Split text into pre-tokens and return their concatenated token ids."""
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, self._split(text))), np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, which may contain incomplete UTF-8 sequences."""
        return self._bytes.take(ids).buffers()[2].to_pybytes() if len(ids) else b""

    def _split(self, text: str) -> list[str]:
        """Split text into pre-tokens, falling back to `tokenizers` if it contains unassigned code points.

        `regex` is faster, but classifies newly added Unicode characters as letters before `tokenizers` does.
        """
        if any(
            unicodedata.category(character) == "Cn"
            for character in set("".join(_NOT_LATIN.findall(text)))
        ):
            return [
                pre_token for pre_token, _ in self._slow_splitter.pre_tokenize_str(text)
            ]
        return self._pattern.findall(text)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # If the pre-token is in the vocabulary, use its id directly, even if no merge sequence produces it.
        piece_id = self._model.piece_to_id(piece)
        ids = [piece_id] if piece_id < len(self._bytes) else self._model.encode(piece)
        return struct.pack(f"{len(ids)}i", *ids)


@lru_cache(maxsize=1)
def _get_codec(content: bytes, pattern: str) -> ByteCodec:
    """Return a per-process codec so that later tasks reuse its pre-token cache."""
    return ByteCodec(parse_rank_file(content), pattern)
