"""Encode text as packed token ids with the ``tokenizers`` library.

Some tokenizers discard whitespace and encode each word independently. Since words repeat, token ids are
cached per word for those tokenizers. This gives the same ids as encoding the whole text, many times faster.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

# Configuration of lowercasing word tokenizers in which no step crosses a whitespace boundary.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def make_text_encoder(
    tokenizer: Tokenizer, width: int
) -> Callable[[pa.BinaryArray], list[bytes]]:
    """Build an encoder from UTF-8 texts to little-endian token ids of 2 or 4 bytes. It adds no special tokens."""
    if supports_word_cache(tokenizer):
        return WordCache(tokenizer, width).encode
    return lambda texts: [
        _encode(tokenizer, text.decode(errors="replace"), width)
        for text in texts.to_pylist()
    ]


def supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's configuration guarantees that ``WordCache`` produces identical ids."""
    config = json.loads(tokenizer.to_str())
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class WordCache(dict):
    """A bounded cache mapping words to packed token ids. Words are encoded on a cache miss."""

    def __init__(
        self, tokenizer: Tokenizer, width: int, capacity: int = _MAX_CACHED_WORDS
    ) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._width = width
        self._capacity = capacity
        # A run of Latin letters is a single pre-token, so it can be mapped to byte-level
        # characters letter by letter and passed directly to the model.
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        }

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text, looking up each distinct word in the batch only once."""
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_array = words.values.view(pa.binary()).dictionary_encode()
        ids = pa.array(
            map(self.__getitem__, dict_array.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := _PLAIN_WORD.fullmatch(text)):
            ids = _encode(self._tokenizer, text, self._width)
        elif (letters := match[1].lower()) != text:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            pre_token = text if text.isascii() else text.translate(self._spelling)
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(pre_token)], self._width
            )
        if len(self) >= self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(self._capacity // 8 + 1):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: str, width: int) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return _pack_ids(encoding.ids, width)


def _pack_ids(ids: Sequence[int], width: int) -> bytes:
    return struct.pack(f"<{len(ids)}{'H' if width == 2 else 'I'}", *ids)
