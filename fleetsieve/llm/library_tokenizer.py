"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once."""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers

from fleetsieve.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from fleetsieve.llm.segments import SegmentCache, build_byte_adjacency
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# UTF-8 lead bytes of all Unicode whitespace and separator characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
_WORDS_PER_CALL = 64
_BYTES_PER_BATCH = 256 << 10


class LibraryTokenizer:
    """Encodes Arrow arrays to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer always splits at the space before a word, on both sides of a
    newline before a word, and at the punctuation after a word. For these tokenizers, texts are
    split at the same boundaries and the encoded words are cached. Others encode whole texts.

    Args:
        tokenizer_json: The contents of a tokenizer's JSON file.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self.largest_id = max(vocabulary.values())
        self._words = SegmentCache() if _splits_at_word_boundaries(config) else None

        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._can_open_word = np.ones(256, bool)
        self._can_open_word[list(_WHITESPACE_LEAD_BYTES)] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._can_open_word[content[0]] = (
                len(content),
                False,
            )
        self._ends_word = np.zeros((256, 256), bool)
        self._ends_word[np.ix_(list(_ALPHANUMERIC), list(_PUNCTUATION))] = True
        self._ends_word &= ~build_byte_adjacency(
            token["content"] for token in config["added_tokens"]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        if self._words is None:
            return self._encode_each(binary_array(data, offsets))
        spaces, newlines = (
            self._before_word(separator, data, offsets) for separator in b" \n"
        )
        is_boundary = (
            spaces
            | newlines
            | np.roll(newlines, 1)
            | self._ends_word[np.roll(data, 1), data]
        )
        return self._words.encode(data, offsets, is_boundary, self._encode_words)

    def _before_word(
        self, separator: int, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of `separator` bytes followed by a visible character in the same text."""
        precedes_word = data == separator
        precedes_word[offsets[offsets > 0] - 1] = False
        positions = np.flatnonzero(precedes_word)
        precedes_word[positions] = self._can_open_word[data[positions + 1]]
        return precedes_word

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those with a leading space into concatenated strings."""
        data, offsets = flatten_bytes(words)
        can_concat = self._before_word(ord(" "), data, offsets)[offsets[:-1]]
        data, offsets = flatten_bytes(words.filter(can_concat))
        strings = binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        ids, _ = flatten_lists(self._encode_each(strings))
        ids_per_word = list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        encoded = pa.concat_arrays(
            [self._encode_each(words.filter(~can_concat)), ids_per_word]
        )
        return encoded.take(np.argsort(np.argsort(can_concat, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.view(pa.string()).to_pylist()
        id_lists = []
        for batch_slice in bounded_slices(
            np.fromiter(map(len, strings), np.int64), _BYTES_PER_BATCH
        ):
            encodings = self._tokenizer.encode_batch_fast(
                strings[batch_slice], add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return list_array(np.fromiter(chain.from_iterable(id_lists), np.int32), offsets)


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    boundary_flags = ("lstrip", "rstrip", "single_word")
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            {" ", "\n"} & set(token["content"])
            or any(token[flag] for flag in boundary_flags)
            for token in config["added_tokens"]
        )
    )
