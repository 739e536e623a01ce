"""Byte-level BPE encoding with a cache, so that frequent words are tokenized only once."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyhex.llm.arrays import binary_array, to_utf8_bytes

ID_BYTES = 4

_REMEMBERED_BYTES = 32 << 20
# An optional space followed by Latin letters, which a byte-level tokenizer treats as one word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class ByteBpe:
    """Batch encoder that produces the same ids as the ``tokenizers`` library does on whole texts.

    A byte-level tokenizer never merges across words, so texts can be split at word boundaries and
    the ids of each piece cached. For other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(tokenizer_json)
        self._is_byte_level = _is_plain_byte_level(config)
        self._added = "".join(token["content"] for token in config["added_tokens"])
        self._alphabet = _byte_to_unicode()
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value as little-endian uint32."""
        data, bounds = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_byte_level:
            is_boundary[1 : len(data) - 1] = self._word_breaks(data)
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(word_offsets, bounds), ids), b""
        )

    def _word_breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed word starts, covering all bytes except the first and last."""
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_delimiter = (data < 0x80) & ~is_letter
        for added_token_byte in set(re.sub("[A-Za-z]", "", self._added).encode()):
            is_delimiter &= data != added_token_byte
        is_visible = (data > 0x20) & (data < 0x7F)
        breaks = is_letter[:-2] & is_delimiter[1:-1]
        breaks |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
        breaks[1:] |= is_visible[:-3] & (data[1:-2] == ord("\n")) & is_visible[2:-1]
        return breaks

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._tokenize, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, word: bytes) -> bytes:
        # Skip the library's pre-tokenization if possible: it takes three times as long as merging.
        if self._is_byte_level and _PLAIN_WORD.fullmatch(word.decode()):
            tokens = self._merge(word.decode("latin-1").translate(self._alphabet))
            return array("I", [token.id for token in tokens]).tobytes()
        encoded = self._tokenizer.encode(word.decode(), add_special_tokens=False)
        return array("I", encoded.ids).tobytes()


def _byte_to_unicode() -> list[str]:
    """Map each byte to its own character if printable, else to the next unused one above U+00FF."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (char for char in alphabet if ord(char) > 0xFF)
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
