from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kentro.llm import corpus
from kentro.llm.tokens import text_encoder, get_vocabulary_path
from tests.llm.samples import unpack_token_ids

CHARACTERS = "aBz' .,!)\"#\n\t\x0b\x1c\x85\xa0\u0301\u0338İΣßÉí7<|>"
FRAGMENTS = [*CHARACTERS, "'s", "'LL", "the", "<|endoftext|>"]
TEXT_STRATEGY = st.text(max_size=30) | st.lists(
    st.sampled_from(FRAGMENTS), max_size=20
).map("".join)


@cache
def _load_encoders(name):
    path = get_vocabulary_path(name)
    return text_encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(text=TEXT_STRATEGY)
@settings(deadline=None, max_examples=600)
def test_token_ids_match_reference_tokenizer(name, text):
    encode, reference = _load_encoders(name)
    assert (
        unpack_token_ids(encode(text.encode()))
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_latin_character_encoding_matches_reference_tokenizer():
    encode, reference = _load_encoders("word_bpe_49k.json")
    text = " ".join(f"{c} a{c} {c}B. é{c}é" for c in map(chr, range(0x250)))
    assert (
        unpack_token_ids(encode(text.encode()))
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(corpus, "_CACHED_WORDS", 10)
    length_cache = corpus.WordCache(len)
    assert [length_cache["x" * n] for n in range(200)] == list(range(200))
    assert len(length_cache) <= 10
