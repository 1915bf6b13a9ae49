"""Read and write a corpus as compressed files of token ids, ordered by document id.

A file is a sequence of blocks of whole documents. Each block can be validated and decoded independently:

    magic "BTK1" | length of the body | CRC-32 of the body | body

The body contains the vocabulary size, the document count and the CRC-32 of the token ids, then each
document's id and token count, then the token ids encoded by `range_coder`. All numbers are
little-endian.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, pairwise
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.llm.documents import doc_id, encode_utf8
from barrelcast.llm.file_sets import (
    Chunks,
    FileSizeLimits,
    compute_range_boundaries,
    read_file_set,
    write_file_set,
)
from barrelcast.llm.memos import CachedWordMapper
from barrelcast.llm.plain_words import (
    isolates_letters,
    letter_encoder,
    split_off_letters,
)
from barrelcast.llm.range_coder import decode_ids, encode_ids
from barrelcast.llm.tasks import Rows, batched_by_size
from barrelcast.llm.vocabularies import broadcast_file, drops_whitespace, load_tokenizer

ID_TYPE = np.dtype("<u4")
"""The dtype of packed, uncompressed token ids."""

_MAGIC = b"BTK1"
_FRAME_HEADER = struct.Struct("<4sQI")
_BLOCK_SUMMARY = struct.Struct("<III")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_DOCUMENT_OVERHEAD = 32
_TEXT_BATCH_BYTES = 6 * 2**20
_WORD_BATCH_SIZE = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_block: int = 5_000_000,
    sizes: FileSizeLimits = FileSizeLimits(),
) -> None:
    """Tokenize each text using a tokenizer JSON file, append `eos_id`, and write the token ids to a directory.

    No other special token is added. A null or empty text produces only the EOS id. Blocks hold about
    `tokens_per_block` tokens, but a document is never split, regardless of length. Null document ids
    sort first, ties are ordered by text, and duplicate rows are all written. Empty input produces a
    manifest with no files.
    """
    tokenizer_file = broadcast_file(docs.sparkSession, tokenizer_path)
    vocabulary_size = (
        max(eos_id, *load_tokenizer(tokenizer_file.value).get_vocab().values()) + 1
    )
    packed_eos = _pack_ids([eos_id])

    def tokenize_rows(rows: Rows) -> Rows:
        tokenize = _get_batch_encoder(tokenizer_file.value)
        for batch in batched_by_size(
            rows, lambda row: len(row[1]) + _DOCUMENT_OVERHEAD, _TEXT_BATCH_BYTES
        ):
            doc_ids, texts = zip(*batch, strict=True)
            yield from zip(
                doc_ids,
                (packed + packed_eos for packed in tokenize(texts)),
                strict=True,
            )

    def encode(rows: Rows) -> Chunks:
        for block in batched_by_size(tokenize_rows(rows), _room_for, tokens_per_block):
            yield _encode_block(block, vocabulary_size)

    df = docs.select(doc_id(), encode_utf8().alias("text"))
    boundaries = compute_range_boundaries(
        df, "doc_id", F.length("text") + _DOCUMENT_DTYPE.itemsize, sizes.range_bytes
    )
    write_file_set(
        df,
        path,
        order=["doc_id", "text"],
        cuts=boundaries,
        encode=encode,
        suffix=".tokens",
        file_bytes=sizes.file_bytes,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed directory as one row per document; a corrupt block fails the read.

    The columns are `doc_id`, `start` (the token count of all preceding documents), `n_tokens` (including
    EOS) and `packed_ids`, which `numpy.frombuffer(packed_ids, ID_TYPE)` converts to an array.
    """
    return read_file_set(
        spark,
        path,
        _decode_blocks,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _room_for(document: tuple[int | None, bytes]) -> int:
    return len(document[1]) // ID_TYPE.itemsize + _DOCUMENT_OVERHEAD


@lru_cache(maxsize=1)
def _get_batch_encoder(content: bytes) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Return a function mapping UTF-8 texts to packed ids, caching per word when that gives the same result."""
    tokenizer = load_tokenizer(content)

    def tokenize_texts(texts: Sequence[bytes]) -> list[bytes]:
        return [
            _pack_ids(
                tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            for text in texts
        ]

    def tokenize_words(words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORD_BATCH_SIZE
        ):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed, bounds = _pack_ids(encoding.ids), np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (
                packed[start:end]
                for start, end in pairwise((bounds * ID_TYPE.itemsize).tolist())
            )

    if not drops_whitespace(tokenizer):
        return tokenize_texts
    if not isolates_letters(tokenizer):
        return CachedWordMapper(tokenize_words).translate
    encode_letters = letter_encoder(tokenizer)

    def tokenize_parts(parts: list[bytes]) -> list[bytes]:
        fast_path_ids = [
            ids and _pack_ids(ids)
            for ids in (encode_letters(part.decode(errors="replace")) for part in parts)
        ]
        fallback_ids = tokenize_words(
            [
                part
                for part, packed in zip(parts, fast_path_ids, strict=True)
                if not packed
            ]
        )
        return [packed or next(fallback_ids) for packed in fast_path_ids]

    return CachedWordMapper(tokenize_parts, split=split_off_letters).translate


def _encode_block(
    documents: list[tuple[int | None, bytes]], vocabulary_size: int
) -> tuple[bytes, int]:
    ids = np.frombuffer(b"".join(packed for _, packed in documents), ID_TYPE)
    doc_table = [
        (id_ or 0, id_ is not None, len(packed) // ID_TYPE.itemsize)
        for id_, packed in documents
    ]
    body = (
        _BLOCK_SUMMARY.pack(vocabulary_size, len(documents), zlib.crc32(ids))
        + np.array(doc_table, _DOCUMENT_DTYPE).tobytes()
        + encode_ids(ids.view("<i4"), vocabulary_size)
    )
    return _FRAME_HEADER.pack(_MAGIC, len(body), zlib.crc32(body)) + body, len(ids)


def _decode_block(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    vocabulary_size, n_documents, ids_crc = _BLOCK_SUMMARY.unpack_from(body)
    doc_table = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _BLOCK_SUMMARY.size)
    encoded = body[_BLOCK_SUMMARY.size + doc_table.nbytes :]
    ids = decode_ids(encoded, int(doc_table["n_tokens"].sum()), vocabulary_size).astype(
        "<i4", copy=False
    )
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("the decoded ids of a block do not match their checksum")
    return doc_table, ids


def _decode_blocks(stream: BinaryIO, ids_before: int) -> Rows:
    while header := stream.read(_FRAME_HEADER.size):
        magic, length, body_crc = _FRAME_HEADER.unpack(header)
        if magic != _MAGIC or zlib.crc32(body := stream.read(length)) != body_crc:
            raise ValueError("a block of a token file does not match its checksum")
        doc_table, ids = _decode_block(body)
        offset = 0
        for document_id, has_id, n_tokens in doc_table.tolist():
            yield document_id if has_id else None, ids_before + offset, n_tokens, ids[
                offset : offset + n_tokens
            ].tobytes()
            offset += n_tokens
        ids_before += offset
