"""Encode text with a `tokenizers` file, caching token ids per distinct word when the tokenizer supports it."""

import json
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Returns one uint32 array of token ids per text.
Encoder = Callable[[pa.Array], list[np.ndarray]]

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the byte-to-Unicode table.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_CACHE_BYTES = 24 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that can be broadcast, so executors do not need the tokenizer file."""

    definition: str
    added_tokens: list[str]
    byte_ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return cls(tokenizer.to_str(), added_tokens, _byte_ranks(tokenizer))

    def encoder(self) -> Encoder:
        """Return an encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`."""
        get_tokenizer = cache(lambda: Tokenizer.from_str(self.definition))

        def encode_text(text: str) -> np.ndarray:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self.byte_ranks:
            return _WordwiseEncoder(self, encode_text)
        return lambda texts: list(map(encode_text, texts.to_pylist()))


def _byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless merging by lowest id is guaranteed to match the tokenizer.

    This requires plain byte-level BPE whose ids increase in merge order and whose tokens each encode to themselves.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or model["dropout"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return None
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer["use_regex"]:
        return None

    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(unprintable)}
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *codepoint_to_byte]), *merged_tokens]
    if any(
        [piece.value for piece in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class _WordwiseEncoder:
    """Encodes word by word, splitting before each space followed by a visible character.

    No byte-level token spans such a boundary. The rare texts that contain an added token use the full tokenizer.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_text: Callable[[str], np.ndarray]
    ):
        self._added_tokens = vocabulary.added_tokens
        self._encode_whole = encode_text
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=vocabulary.byte_ranks,
            special_tokens={},
        )
        # Storing the cache as two Arrow arrays uses a fifth of the memory of a dict.
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.cast(pa.large_string())
        words, first_word_indices = _split_into_words(texts)
        encoded = pc.dictionary_encode(words)
        ids_by_word = self._ids_of(encoded.dictionary).take(encoded.indices)
        offsets, data = _get_offsets_and_bytes(ids_by_word)
        ids = np.split(
            data[: offsets[-1]].view(np.uint32), offsets[first_word_indices[1:]] // 4
        )

        for added_token in self._added_tokens:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, added_token)
            ).to_pylist():
                ids[row] = self._encode_whole(texts[row].as_py())
        return ids

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. If the cache exceeds its size limit, evict all other words."""
        word_indices = pc.index_in(self._known, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))

        encoded = map(
            self._merger.encode_ordinary, new_words.to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(
            [array("I", ids).tobytes() for ids in encoded], pa.large_binary()
        )
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known, self._known_ids = words, ids
        return ids


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    return np.frombuffer(
        offsets, np.int64, len(values) + 1, 8 * values.offset
    ), np.frombuffer(data or b"", np.uint8)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of words and the index of each text's first word."""
    offsets, data = _get_offsets_and_bytes(texts)
    spaces = offsets[0] + np.flatnonzero(
        data[offsets[0] : offsets[-1]][:-1] == ord(" ")
    )
    word_offsets = np.sort(
        np.concatenate([spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]], offsets]),
        kind="stable",
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets[:-1])
