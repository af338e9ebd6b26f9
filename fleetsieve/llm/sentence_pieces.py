"""Encoding and decoding for SentencePiece BPE models, matching the library's output exactly."""

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, make_valid_utf8, struct
from sentencepiece import sentencepiece_model_pb2 as model_format

from fleetsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from fleetsieve.llm.backtracking import BacktrackingEncoder
from fleetsieve.llm.chunks import LARGE_CHUNK_BYTES, make_text_udf
from fleetsieve.llm.frames import document_text, cache_per_worker, unpack_rows
from fleetsieve.llm.segments import (
    SegmentCache,
    build_byte_adjacency,
    append_token_id,
    read_tokenizer_file,
)
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each document's full `text` into a `token_ids` column, without a shuffle.

    Null or empty text yields only the EOS id. Out-of-vocabulary characters use byte fallback,
    and invalid UTF-8 bytes are treated as U+FFFD. Duplicate rows are each encoded.

    Args:
        model_path: Path to a model file on the driver. Defaults to `DEFAULT_MODEL` in TOKENIZER_DIR.
        round_trip: Also add a `decoded` column with the text decoded from the token ids.
    """
    serialized = read_tokenizer_file(model_path, DEFAULT_MODEL)
    _parse_model(serialized)
    load_model = cache_per_worker(
        documents.sparkSession, SentencePieceModel, serialized
    )
    fields = {"token_ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})

    def encode(texts: pa.Array) -> pa.Array:
        model = load_model()
        ids = (
            append_token_id(model.encode(texts), model.end_id)
            if add_end
            else model.encode(texts)
        )
        columns = [ids, model.decode(ids)] if round_trip else [ids]
        return pa.StructArray.from_arrays(columns, list(fields))

    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    text = make_valid_utf8(document_text())
    encoded = make_text_udf(encode, result_type, LARGE_CHUNK_BYTES)(text).alias(
        "encoded"
    )
    encoded_df = documents.select(struct("*").alias("row"), encoded)
    return unpack_rows(encoded_df, **{name: col("encoded")[name] for name in fields})


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    Control ids, null ids and null arrays produce no text. Out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    serialized = read_tokenizer_file(model_path, DEFAULT_MODEL)
    load_model = cache_per_worker(df.sparkSession, SentencePieceModel, serialized)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(load_model().decode, batches)

    ids = array_compact(col("token_ids").cast("array<bigint>"))
    return df.withColumn("decoded", decode(ids))


class SentencePieceModel:
    """SentencePiece tokenizer for Arrow arrays. The whitespace marker is stored as a plain space.

    BPE never merges two characters that are not adjacent in any piece, such as a letter followed by
    a comma. Texts are split at those boundaries, and each distinct segment is encoded once.
    """

    def __init__(self, serialized: bytes) -> None:
        model = _parse_model(serialized)
        vocab = {}
        scores = {}
        self._byte_ids = {}
        surfaces = []
        for token_id, entry in enumerate(model.pieces):
            piece = entry.piece.replace(_SPACE_MARK, " ")
            if entry.type == entry.NORMAL:
                vocab[piece], scores[piece] = token_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[surfaces[-1][0]] = token_id
            else:
                is_unknown = entry.type == entry.UNKNOWN
                surfaces.append(
                    model.trainer_spec.unk_surface.encode() if is_unknown else b""
                )

        self.end_id = model.trainer_spec.eos_id
        self._unknown_id = model.trainer_spec.unk_id
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [token_id for piece, token_id in vocab.items() if piece[0] == " "]
        ] = True
        self._alphabet = {piece for piece in vocab if len(piece) == 1}
        self._encoder = BacktrackingEncoder(vocab, scores)
        self._can_cut = ~build_byte_adjacency(vocab)
        self._can_cut[:, _CONTINUATION_BYTES] = False
        self._words = SegmentCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        if self._adds_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], 0x20)
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = self._can_cut[np.roll(data, 1), data]
        return self._words.encode(data, offsets, is_boundary, self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, bounds = flatten_bytes(self._surfaces.take(ids))
        # Find the token containing each text's first byte, skipping leading zero-length tokens.
        first_indices = np.searchsorted(bounds, bounds[offsets[:-1]], "right") - 1
        texts = []
        for text, first_idx in zip(
            binary_array(data, bounds[offsets]).to_pylist(), first_indices
        ):
            if self._adds_space and text and self._opens_word[ids[first_idx]]:
                text = text[1:]
            texts.append(_sanitise_utf8(text))
        return pa.array(texts, pa.binary()).view(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        in_alphabet = self._alphabet.issuperset
        encode = self._encoder.encode
        id_lists = [
            encode(word) if in_alphabet(word) else self._encode_with_bytes(word)
            for word in words.view(pa.string()).to_numpy(zero_copy_only=False)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return list_array(np.fromiter(chain.from_iterable(id_lists), np.int32), offsets)

    def _encode_with_bytes(self, word: str) -> list[int]:
        """Encode a word, using byte fallback for out-of-vocabulary characters.

        No piece contains such a character, so no merge can span one.
        """
        ids = []
        for in_alphabet, characters in groupby(word, self._alphabet.__contains__):
            segment = "".join(characters)
            if in_alphabet:
                ids += self._encoder.encode(segment)
            else:
                ids += (self._byte_ids[byte] for byte in segment.encode())
        return ids


def _sanitise_utf8(text: bytes) -> bytes:
    try:
        text.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "�", text.decode(errors="surrogateescape")
        ).encode()
    return text


def _parse_model(serialized: bytes) -> "model_format.ModelProto":
    """Parse a model, raising ValueError if this encoder cannot reproduce its output exactly."""
    model = model_format.ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = [entry.piece for entry in model.pieces if entry.type == entry.NORMAL]
    unsupported = {
        "a type other than BPE": trainer.model_type != trainer.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "no end id": trainer.eos_id < 0,
        "normalisation rules": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "special handling of white space": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
        "pieces that span words": any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ),
        "characters that are no pieces": not {_SPACE_MARK, *"".join(pieces)}
        <= set(pieces),
    }
    if detected := [
        feature for feature, is_present in unsupported.items() if is_present
    ]:
        raise ValueError(f"cannot encode with a model that has {', '.join(detected)}")
    return model
