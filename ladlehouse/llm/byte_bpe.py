"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair that forms the highest-scoring piece, while rank-based BPE merges the pair with
the lowest rank. A model with one piece per token, one character per byte and the negated rank as the score therefore
produces the same ids. The model is built directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ladlehouse.llm.arrays import build_binary_array, flatten_bytes, lengths_to_offsets
from ladlehouse.llm.runtime import configure_session
from ladlehouse.llm.tokenizing import CachingEncoder, broadcast_vocabulary

# GPT-2 pre-tokenization pattern: contractions, and runs of letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to U+0100 + b, a letter with no special meaning in SentencePiece.
_BYTE_ALPHABET = "".join(map(chr, range(0x100, 0x200)))

# Field numbers and enum values of SentencePiece's ModelProto message.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE = _BPE_MODEL = 2


class ByteBpe:
    """Column functions for BPE encoding and decoding, using a file with one base64 token and its rank per line.

    They run row by row without a shuffle, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        configure_session(spark)
        self._vocabulary = broadcast_vocabulary(spark, ranks_file)
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array<int> of token ids, with no special tokens. Null or empty text yields no ids."""
        vocabulary = self._vocabulary
        pattern = self._pattern

        @F.arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return _encode(texts, vocabulary.value, pattern)

        return encode_udf(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may not be valid UTF-8. Null decodes as empty; unknown ids raise."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, vocabulary.value)

        return decode_udf(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of the token `ids` and the `decoded` bytes.

        This needs one Python worker per task, whereas using the results of both `encode` and `decode` needs two.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = _encode(texts, vocabulary.value, pattern)
            return pa.StructArray.from_arrays(
                [ids, _decode(ids, vocabulary.value)], ["ids", "decoded"]
            )

        return round_trip_udf(text)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. All 256 single-byte tokens must be present."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    if max(ranks.values()) >= 2**24:
        raise ValueError(
            "Scores are 32-bit floats, which tell ranks apart only below 2**24"
        )
    return ranks


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized BPE model with identity normalization. Pieces are in `ranks` order, followed by `<unk>`."""
    pieces = [
        {_PIECE_TEXT: _bytes_to_unicode(token).encode(), _PIECE_SCORE: float(-rank)}
        for token, rank in ranks.items()
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN_PIECE})
    disabled_options = dict.fromkeys(
        (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES), 0
    )
    settings = {
        _MODEL_TRAINER: _encode_protobuf_message({_TRAINER_MODEL_TYPE: _BPE_MODEL}),
        _MODEL_NORMALIZER: _encode_protobuf_message(
            {_NORMALIZER_NAME: b"identity", **disabled_options}
        ),
    }
    return b"".join(
        _encode_protobuf_message({_MODEL_PIECE: _encode_protobuf_message(piece)})
        for piece in pieces
    ) + _encode_protobuf_message(settings)


def _encode(texts: pa.Array, vocabulary: bytes, pattern: str) -> pa.ListArray:
    ids, offsets = _get_encoder(vocabulary, pattern).encode(texts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def _decode(id_lists: pa.ListArray, vocabulary: bytes) -> pa.Array:
    tokens = _tokens_by_id(vocabulary).take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("An id is null or not in the vocabulary")
    content, token_offsets = flatten_bytes(tokens)
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return build_binary_array(content, token_offsets[row_offsets]).cast(pa.binary())


@lru_cache(maxsize=1)
def _load_tokenizer(content: bytes) -> tuple[dict[bytes, int], SentencePieceProcessor]:
    ranks = read_ranks(content)
    return ranks, SentencePieceProcessor(model_proto=build_sentencepiece_model(ranks))


@lru_cache(maxsize=1)
def _get_encoder(content: bytes, pattern: str) -> CachingEncoder:
    ranks, processor = _load_tokenizer(content)
    rank_by_piece = list(ranks.values())
    pre_tokenize = regex.compile(pattern).findall

    def encode(strings: list[str]) -> list[list[int]]:
        pre_tokens = [
            [match.encode() for match in pre_tokenize(string)] for string in strings
        ]
        # A pre-token in the vocabulary maps directly to its id, even if no sequence of merges produces it.
        oov_tokens = [
            token
            for token in set(chain.from_iterable(pre_tokens))
            if token not in ranks
        ]
        piece_ids = processor.encode(
            list(map(_bytes_to_unicode, oov_tokens)), num_threads=1
        )
        ids = {
            token: [rank_by_piece[piece] for piece in pieces]
            for token, pieces in zip(oov_tokens, piece_ids, strict=True)
        }
        return [
            [rank for token in tokens for rank in ids.get(token) or [ranks[token]]]
            for tokens in pre_tokens
        ]

    return CachingEncoder(encode)


@lru_cache(maxsize=1)
def _tokens_by_id(content: bytes) -> pa.Array:
    ranks, processor = _load_tokenizer(content)
    unicode_to_bytes = str.maketrans(
        _BYTE_ALPHABET, bytes(range(256)).decode("latin-1")
    )
    tokens = [None] * (max(ranks.values()) + 1)
    for piece_id, rank in enumerate(ranks.values()):
        tokens[rank] = (
            processor.id_to_piece(piece_id)
            .translate(unicode_to_bytes)
            .encode("latin-1")
        )
    return pa.array(tokens, pa.large_binary())


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_ALPHABET)


def _encode_protobuf_message(fields: Mapping[int, bytes | float | int]) -> bytes:
    """Serialize fields in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        match value:
            case bytes():
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(value))
                    + value
                )
            case float():
                encoded += _encode_varint(field_number << 3 | 5) + struct.pack(
                    "<f", value
                )
            case int():
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
