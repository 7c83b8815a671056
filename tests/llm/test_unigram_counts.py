from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from kentro.llm import queries, recipe
from kentro.llm.tokens import get_vocabulary_path
from kentro.llm.unigram_counts import Vocabulary, count_tokens, make_text_token_counter
from tests.llm.samples import EDGE_CASE_ROWS, read_texts

BYTE_PIECES = {f"<0x{byte:02X}>": 0.0 for byte in range(256)}


def _make_reference_token_counter(vocabulary):
    unk_id = list(vocabulary.scores).index(vocabulary.unknown_piece)
    model = models.Unigram(
        list(vocabulary.scores.items()), unk_id, vocabulary.byte_fallback
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text or "").ids)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(
        get_vocabulary_path(recipe.SENTENCEPIECE_MODEL_FILE)
    )


@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3), st.sampled_from([-1.0, -2.0, -3.0])
    ),
    st.lists(st.sampled_from([*"aabbé ▁😀\n", "<unk>"]), max_size=14).map("".join),
    st.booleans(),
)
@settings(deadline=None, max_examples=600)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    vocabulary = Vocabulary({"<unk>": 0.0, **BYTE_PIECES, **scores}, byte_fallback)
    assert make_text_token_counter(vocabulary)(
        text.encode()
    ) == _make_reference_token_counter(vocabulary)(text)


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert make_text_token_counter(Vocabulary(scores))(b"abc") == 3


def test_counts_tokens_in_edge_case_rows(odd_docs, vocabulary):
    reference_counter = _make_reference_token_counter(vocabulary)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, count_tokens(odd_docs, vocabulary).collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).isEmpty()


def test_job_matches_reference_tokenizer(spark, small_dir, vocabulary):
    reference_counter = _make_reference_token_counter(vocabulary)
    actual = (
        queries.unigram_token_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(actual) == {
        doc_id: reference_counter(text)
        for doc_id, text in read_texts(small_dir).items()
    }
