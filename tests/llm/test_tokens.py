"""Test encoding, token files and sequence packing against reference tokenizers run on full texts."""

import io
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from ladlehouse.llm import queries, tokenizing
from ladlehouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    build_sentencepiece_model,
)
from ladlehouse.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from ladlehouse.llm.planes import BIT_PLANES, BYTE_PLANES, encode_block, read_block
from ladlehouse.llm.token_files import read_token_files, write_token_files
from ladlehouse.llm.tokenizing import (
    CachingEncoder,
    library_encoder,
    get_vocabulary_path,
)
from tests.llm.samples import (
    pack_uint32,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_dataframe, values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "Σ",
    "́",
    "7",
    "'s",
    ".",
    "<|endoftext|>",
]
FRAGMENTS += ["~", " ~", " word", "\nWord", "end.", "s,", "x?!", ":", ";"]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


@pytest.fixture(scope="module")
def rank_encoding():
    ranks = read_ranks(Path(get_vocabulary_path(RANKS)).read_bytes())
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXT_LISTS)
@example(texts=["\n\n", "a"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = library_encoder(Path(get_vocabulary_path(name)).read_bytes())
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        [*encode_with_reference_tokenizer(name, t), 7] for t in texts
    ]


def test_context_dependent_tokenizer_receives_full_texts():
    encoder = CachingEncoder(
        lambda strings: [[len(string)] if string else [] for string in strings]
    )
    assert encoder.encode(pa.array(["one two three", None]))[0].tolist() == [13]


def test_word_cache_splits_off_trailing_punctuation_unless_merged_in_vocabulary():
    encoder_inputs = []

    def encode(strings):
        encoder_inputs.extend(strings)
        return [list(string.replace("etc.", "&").encode()) for string in strings]

    encoder = CachingEncoder(encode, vocabulary=["etc.", ",", "!"])
    text = " salt, salt! salt etc."
    ids = encoder.encode(pa.array([text]))[0]
    assert (bytes(ids.tolist()), "".join(encoder_inputs).count("salt")) == (
        b" salt, salt! salt &",
        1,
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 64)
    encoder = CachingEncoder(
        lambda strings: [list(string.encode()) for string in strings]
    )
    for text in (generate_prose(1, 3000), generate_prose(2, 3000)):
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)),
    st.sampled_from([BIT_PLANES, BYTE_PLANES]),
)
def test_blocks_are_self_delimiting_and_round_trip(numbers, plane_bits):
    stream = io.BytesIO(
        encode_block(np.array(numbers, np.uint64), plane_bits) + b"next"
    )
    assert (read_block(stream).tolist(), stream.read()) == (numbers, b"next")


def test_read_block_raises_on_corrupted_plane():
    block = bytearray(encode_block(np.random.default_rng(0).integers(0, 50_000, 1000)))
    block[len(block) // 4] ^= 1
    with pytest.raises(zstandard.ZstdError):
        read_block(io.BytesIO(block))


@pytest.mark.parametrize(
    ("block_ids", "plane_bits"), [(257, BIT_PLANES), (2**16, BYTE_PLANES)]
)
def test_token_files_contain_all_rows_in_doc_id_order(
    strained_spark, tmp_path, block_ids, plane_bits
):
    rows = make_edge_case_rows()
    folder = str(tmp_path / "token files")
    layout = {"block_ids": block_ids, "plane_bits": plane_bits}
    write_token_files(
        documents(strained_spark, rows),
        folder,
        get_vocabulary_path(BYTE_LEVEL),
        end_id=0,
        **layout,
    )
    # Simulate an orphan file left by a failed task.
    Path(folder, "part-000000-lost.planes").write_bytes(b"unfinished")

    actual = sorted(
        read_token_files(strained_spark, folder).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (row[0], pack_uint32([*encode_with_reference_tokenizer(BYTE_LEVEL, row[1]), 0]))
        for row in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows[:-2]),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert sorted(read_token_files(strained_spark, folder, (50, 70)).collect()) == [
        row for row in actual if row.doc_id in (50, 60, 70)
    ]
    partial_block_counts_df = (
        strained_spark.read.parquet(f"{folder}/index")
        .filter(f"ids != {block_ids}")
        .groupBy("file")
        .count()
    )
    assert {count for _, count in partial_block_counts_df.collect()} == {1}


@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_first_fit_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(
            enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20), strict=True))
        )
        == expected
    )


def test_every_token_is_packed_exactly_once_without_gaps(spark, strained_spark):
    rows = [
        *make_edge_case_rows(),
        *[(5, generate_prose("hot", 30), "en", "web")] * 300,
    ]
    options = {
        "tokenizer_file": get_vocabulary_path(WORD_LEVEL),
        "end_id": 1,
        "sequence_length": 128,
        "group_bytes": 9000,
    }
    packed_df = pack_documents(documents(spark, rows), **options)
    actual = packed_df.collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode_with_reference_tokenizer(WORD_LEVEL, text), 1]
        expected.update(
            (doc_id, start, len(ids), pack_uint32(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in actual
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert (len(sequences[row.sequence_id]), len(row.ids)) == (
            4 * row.offset,
            4 * row.length,
        )
        sequences[row.sequence_id] += row.ids
    for row in build_padded_sequences(
        packed_df, pad_id=9, sequence_length=128
    ).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert row.n_tokens <= 128 and row.ids == sequences.pop(
            row.sequence_id
        ) + pack_uint32([9] * padding)
    assert not sequences
    assert values(
        pack_documents(documents(strained_spark, rows[::-1]), **options)
    ) == values(packed_df)


def test_sentencepiece_model_scores_pieces_by_negative_rank():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    model = SentencePieceProcessor(model_proto=build_sentencepiece_model(ranks))
    assert [model.get_score(piece) for piece in (3, 256, 257)] == [-3, -256, -257]
    assert model.encode("".join(model.id_to_piece(byte) for byte in b" abc  ")) == [
        32,
        97,
        256,
        32,
        32,
    ]


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, rank_encoding):
    all_tokens = (
        token.decode(errors="ignore") for token in rank_encoding.token_byte_values()
    )
    texts = [
        *(row[1] for row in make_edge_case_rows()),
        "\n".join(all_tokens),
        " a".join(map(chr, range(0x800))),
    ]
    bpe = ByteBpe(spark, get_vocabulary_path(RANKS))
    encoded_df = documents(spark, list(enumerate(texts))).select(
        "text", bpe.encode("text").alias("ids")
    )
    for text, ids, decoded, round_trip in encoded_df.select(
        "*", bpe.decode("ids"), bpe.round_trip("text")
    ).collect():
        assert (
            (ids, decoded)
            == round_trip
            == (rank_encoding.encode_ordinary(text or ""), (text or "").encode())
        )


def test_byte_bpe_digests_evaluate_python_udf_once(spark, sample_folder, capsys):
    queries.byte_bpe_digests(spark, sample_folder).explain()
    assert capsys.readouterr().out.count("there_and_back") == 1


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    decoded_col = ByteBpe(spark, get_vocabulary_path(RANKS)).decode("ids")
    assert values(
        make_dataframe(spark, "ids array<int>", [(None,), ([0],)]).select(decoded_col)
    ) == [(b"",), (b"!",)]
    with pytest.raises(PythonException):
        make_dataframe(spark, "ids array<int>", [([60_000],)]).select(
            decoded_col
        ).collect()


def test_sample_corpus_digests_match_reference_tokenizers(
    spark, medium_folder, rank_encoding
):
    texts = dict(
        spark.read.parquet(f"{medium_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    start = 0
    for row in sorted(queries.token_file_digests(spark, medium_folder).collect()):
        ids = [*encode_with_reference_tokenizer(BYTE_LEVEL, texts[row.doc_id]), 0]
        assert row[1:] == (start, len(ids), zlib.crc32(pack_uint32(ids)))
        start += len(ids)
    for row in queries.byte_bpe_digests(spark, medium_folder).collect():
        ids = rank_encoding.encode_ordinary(texts[row.doc_id])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), texts[row.doc_id])
        )
        assert row[1:] == (len(ids), *digests)
    packed_rows = queries.packed_pieces(spark, medium_folder).collect()
    for row in packed_rows:
        ids = [*encode_with_reference_tokenizer(WORD_LEVEL, texts[row.doc_id]), 1]
        assert row.ids_crc32 == zlib.crc32(
            pack_uint32(ids[row.start : row.start + row.length])
        )
    assert sum(row.length for row in packed_rows) > 0.995 * 2048 * len(
        {row.sequence_id for row in packed_rows}
    )
