"""Tests for SentencePiece encoding and seekable token files against the reference tokenizers."""

import io
import random
import struct
import zlib
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from fleetsieve.llm import queries
from fleetsieve.llm.arrays import flatten_bytes
from fleetsieve.llm.backtracking import BacktrackingEncoder
from fleetsieve.llm.library_tokenizer import LibraryTokenizer
from fleetsieve.llm.seekable import SeekableReader, SeekableWriter
from fleetsieve.llm.segments import SegmentCache
from fleetsieve.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from fleetsieve.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, overlapping_rows, prose
from tests.support import assert_rows_equal, collect_dicts

_TEXT_FRAGMENTS = [
    *" ▁\n\r\t  '<=-.1aeinstéß語🙂",
    "   ",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join)
)
_EDGE_CASE_FRAGMENTS = [*" \n\ts1'.<é\u00a0", "<|endoftext|>"]
ALL_SHORT_TEXTS = [
    "".join(parts)
    for n in range(5)
    for parts in product(_EDGE_CASE_FRAGMENTS, repeat=n)
]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return SentencePieceModel((tokenizer_dir / DEFAULT_MODEL).read_bytes())


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizer_dir):
    return LibraryTokenizer((tokenizer_dir / DEFAULT_TOKENIZER).read_bytes())


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_backtracks_when_longest_match_conflicts_with_bpe_merges():
    scores = {
        "a": 0,
        "b": 0,
        "c": 0,
        "d": 0,
        "cd": -1,
        "ab": -2,
        "abc": -3,
        "dab": -4,
        "bad": -5,
    }
    pieces = list(scores)
    encoder = BacktrackingEncoder({piece: n for n, piece in enumerate(pieces)}, scores)
    for expected in ["abc"], ["ab", "cd"], ["d", "abc"], ["dab", "cd"], ["b", "a", "d"]:
        assert [
            pieces[token] for token in encoder.encode("".join(expected))
        ] == expected


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_sentencepiece_encode_matches_reference(model, piece_library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        piece_library.encode(text) for text in texts
    ]


def test_sentencepiece_encode_matches_reference_across_vocabulary_and_tied_scores(
    model, piece_library
):
    rng = random.Random(0)
    pieces = piece_library.id_to_piece(list(range(32_000)))
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(3000)]
    texts += [f"{char * length}x" for char in " =-\r" for length in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == piece_library.encode(texts)


@given(
    st.lists(st.lists(st.integers(0, 300) | st.just(28705) | st.integers(0, 31_999)))
)
@settings(deadline=None, max_examples=300)
def test_sentencepiece_decode_matches_reference(model, piece_library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [piece_library.decode(ids) or "" for ids in id_lists]


def test_encodes_and_decodes_edge_case_rows(spark, piece_library):
    rows = [*overlapping_rows(), (600, "x" * 200_000)]
    result_df = decode_pieces(encode_pieces(documents(spark, rows)))
    id_lists = [piece_library.encode(text or "", add_eos=True) for _, text in rows]
    expected = [
        (*row, ids, piece_library.decode(ids)) for row, ids in zip(rows, id_lists)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "token_ids", "decoded"), expected
    )


def test_decode_handles_null_ids_unknown_ids_and_invalid_utf8(spark, piece_library):
    ids_df = spark.createDataFrame(
        [(None,), ([None, 264, 99_999],)], "token_ids array<int>"
    )
    assert_rows_equal(
        decode_pieces(ids_df).select("decoded"),
        [("",), (piece_library.decode([264, 0]),)],
    )
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert encode_pieces(invalid_df, round_trip=True).first().decoded == "a�"


def test_rejects_non_bpe_model(tokenizer_dir):
    unigram = model_format.ModelProto.FromString(
        (tokenizer_dir / DEFAULT_MODEL).read_bytes()
    )
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="other than BPE"):
        SentencePieceModel(unigram.SerializeToString())


def test_sentencepiece_query_matches_reference(
    spark, corpus, corpus_rows, piece_library
):
    expected = []
    for doc_id, text in corpus_rows:
        ids = piece_library.encode(text or "", add_eos=True)
        texts = " ".join(map(str, ids)), piece_library.decode(ids)
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert_rows_equal(queries.sentencepiece_round_trip(spark, corpus.path), expected)


def test_segment_cache_eviction_preserves_results():
    def encode(segments):
        return pa.array(
            [list(segment) for segment in segments.to_pylist()], pa.list_(pa.int32())
        )

    cache = SegmentCache(capacity=400)
    for seed in range(5):
        data, offsets = flatten_bytes(pa.array([prose(seed, 50)]))
        assert cache.encode(data, offsets, data == 0x20, encode).to_pylist() == [
            data.tolist()
        ]


@given(TEXTS_STRATEGY | st.just(EDGE_CASE_TEXTS))
@settings(deadline=None, max_examples=300)
def test_cached_tokenization_matches_reference(byte_tokenizer, byte_library, texts):
    actual = byte_tokenizer.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [
        get_reference_token_ids(byte_library, text) for text in texts
    ]


def test_segmentation_preserves_byte_tokenizer_ids_for_all_short_texts(
    byte_tokenizer, byte_library
):
    actual = byte_tokenizer.encode(pa.array(ALL_SHORT_TEXTS))
    assert actual.to_pylist() == [
        get_reference_token_ids(byte_library, text) for text in ALL_SHORT_TEXTS
    ]


def test_segmentation_preserves_sentencepiece_ids_for_all_short_texts(
    model, piece_library
):
    actual = model.encode(pa.array(ALL_SHORT_TEXTS))
    assert actual.to_pylist() == piece_library.encode(ALL_SHORT_TEXTS)


def test_normalising_tokenizer_skips_segmentation(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    actual = LibraryTokenizer(path.read_bytes()).encode(pa.array(EDGE_CASE_TEXTS))
    reference = tokenizers.Tokenizer.from_file(str(path))
    assert actual.to_pylist() == [
        get_reference_token_ids(reference, text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_contain_all_rows_in_order(spark, tmp_path, byte_library, end_id):
    rows = overlapping_rows()
    path = str(tmp_path / "a corpus")
    write_token_files(
        documents(spark, rows), path, end_id, file_tokens=2000, file_documents=7
    )
    result_rows = sorted(
        collect_dicts(read_token_files(spark, path)), key=lambda row: row["start"]
    )

    doc_ids = [row["doc_id"] for row in result_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert sorted(
        repr((row["doc_id"], row["token_ids"])) for row in result_rows
    ) == sorted(
        repr((doc_id, [*get_reference_token_ids(byte_library, text), end_id]))
        for doc_id, text in rows
    )
    token_stream, decompressor = [], zstandard.ZstdDecompressor()
    for file in sorted(tmp_path.glob("*/tokens/*.zst")):
        reader = decompressor.stream_reader(file.read_bytes(), read_across_frames=True)
        token_stream += np.frombuffer(reader.read(), file.suffixes[0][1:]).tolist()
    assert token_stream == [token for row in result_rows for token in row["token_ids"]]
    assert all(
        token_stream[r["start"] :][: r["n_tokens"]] == r["token_ids"]
        for r in result_rows
    )


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tmp_path, tokenizer_dir
):
    rows = [(n, prose(n, 5)) for n in range(200)] + [(100, "again and again")] * 600
    write_token_files(documents(spark, rows), str(tmp_path), end_id=2)
    file_counts_df = spark.read.parquet(str(tmp_path / "index")).groupBy("file").count()
    assert max(row["count"] for row in collect_dicts(file_counts_df)) < 200
    result_rows = collect_dicts(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in result_rows] == sorted(
        doc_id for doc_id, _ in rows
    )


def test_reads_only_requested_frames_and_ignores_orphan_files(
    spark, tmp_path, byte_library
):
    rows = [(n, prose(n, 40)) for n in range(40)]
    write_token_files(documents(spark, rows), str(tmp_path), end_id=2)
    first_file = min(tmp_path.glob("tokens/*.zst"))
    # Corrupt the first frame and simulate an orphan file left by a failed task.
    first_file.write_bytes(b"oops" + first_file.read_bytes()[4:])
    first_file.with_name("part-00000000-000000-lost.uint16.zst").write_bytes(b"half")

    requested_ids_df = spark.createDataFrame(
        [(1,), (1,), (39,), (77,), (None,)], "doc_id int"
    )
    result_df = read_token_files(spark, str(tmp_path), requested_ids_df).select(
        "doc_id", "token_ids"
    )
    assert_rows_equal(
        result_df,
        [(n, [*get_reference_token_ids(byte_library, rows[n][1]), 2]) for n in (1, 39)],
    )
    with pytest.raises(Exception, match="frame 0 is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), end_id=2)


def test_seekable_reader_detects_corruption_and_truncation():
    stream = io.BytesIO()
    content = random.Random(0).randbytes(64)
    writer = SeekableWriter(stream, level=3)
    writer.add(content)
    writer.finish()
    file_bytes = stream.getvalue()
    assert SeekableReader(io.BytesIO(file_bytes)).frame(0) == content
    with pytest.raises(OSError, match="checksum"):
        SeekableReader(io.BytesIO(file_bytes.replace(content, content[::-1]))).frame(0)
    for truncated in file_bytes[:-1], file_bytes[1:], file_bytes[-12:], b"":
        with pytest.raises(OSError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_token_file_query_matches_reference(spark, corpus, corpus_rows, byte_library):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_rows):
        ids = [*get_reference_token_ids(byte_library, text), 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.token_file_round_trip(spark, corpus.path), expected)
