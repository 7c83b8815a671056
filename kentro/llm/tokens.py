"""Encode text to token ids using a tokenizer file from the ``tokenizers`` library.

In DataFrames, ids are stored as binary values of packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kentro.errors import KentroError
from kentro.llm.corpus import WordCache, broadcast_cached_model

ID_BYTES = 4
ID_DTYPE = "<u4"

# Preprocessing for a word-end BPE: lowercase, drop whitespace and split letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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

# For a word of Latin-1 letters, this preprocessing only lowercases it and maps its UTF-8 bytes to
# characters. Non-printable bytes map to consecutive code points starting at 256.
_LATIN_WORD_RE = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
_BYTE_TO_CODEPOINT = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
_TRAILING_PUNCTUATION = b'.,;:!?)"#*$%&'


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise KentroError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_max_token_id(tokenizer_file: str) -> int:
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values())


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[bytes], bytes]:
    """Return an executor-side function that encodes a full UTF-8 text and appends ``end_id``.

    The tokenizer file is read on the driver. The tokenizer adds no special tokens of its own,
    and neither pads nor truncates.
    """
    get_encoder = broadcast_cached_model(
        spark, text_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_bytes = ids_to_bytes([end_id])
    return lambda text: get_encoder()(text) + end_bytes


def text_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build an encoder matching ``tokenizers``, caching ids per word if context-independent."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_word_end_bpe(json.loads(definition)):
        return lambda text: _encode(tokenizer, text)
    bpe_tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> bytes:
        if word.isalpha():
            normalized = word.lower().decode()
        elif _LATIN_WORD_RE.fullmatch(word):
            normalized = (
                word.decode()
                .lower()
                .encode()
                .decode("latin-1")
                .translate(_BYTE_TO_CODEPOINT)
            )
        else:
            return _encode(tokenizer, word)
        return ids_to_bytes([token.id for token in bpe_tokenize(normalized)])

    get_word_ids = _WordEncoder(encode_word).__getitem__
    return lambda text: b"".join(map(get_word_ids, text.split()))


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return ids_to_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _is_word_end_bpe(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", t["content"]) for t in definition["added_tokens"]
        )
    )


class _WordEncoder(WordCache):
    """Word cache that encodes a word and its trailing punctuation separately.

    A word-end BPE never merges a letter with punctuation, so the stem's cached ids can be reused.
    """

    def compute(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        return self.function(word)
