"""Exact token counts for a unigram vocabulary, without materializing the tokens.

An Aho-Corasick automaton finds the pieces that occur in a word. The Viterbi pass tracks only each
prefix's best score and piece count, so it needs no lattice or backtracking. The counts match the
``Unigram`` model of the ``tokenizers`` library with its ``Metaspace`` pre-tokenizer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from kentro.llm.corpus import (
    WordCache,
    flat_map_rows,
    broadcast_cached_model,
    select_text_bytes,
)

# The space marker used in pieces, and the penalty for unknown characters below the minimum score.
WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their scores. With ``byte_fallback``, unknown text is one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    unknown_piece: str = "<unk>"

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load pieces and scores unchanged from a SentencePiece file of any model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        return cls(
            scores, any(map(model.is_byte, ids)), model.id_to_piece(model.unk_id())
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, without a shuffle.

    A null or empty text has zero tokens. Time and memory are linear in the text length. At every
    prefix, ties between segmentations are broken in favour of the longer last piece. Each input
    row produces one output row, even if its id is null or duplicated. Other columns are ignored,
    and empty input produces no rows.
    """
    vocab_args = (
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
        vocabulary.unknown_piece,
    )
    get_counter = broadcast_cached_model(
        docs.sparkSession,
        lambda *args: make_text_token_counter(Vocabulary(*args)),
        *vocab_args,
    )
    return flat_map_rows(
        select_text_bytes(docs),
        lambda doc_id, text: [(doc_id, len(text), get_counter()(text))],
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def make_text_token_counter(vocabulary: Vocabulary) -> Callable[[bytes], int]:
    """Build a token counter for UTF-8 text that splits on spaces and segments each word."""
    count_word_tokens = _make_word_token_counter(vocabulary)
    marker = WORD_BOUNDARY_MARKER.encode()
    count_cache = WordCache(
        lambda word: count_word_tokens(
            WORD_BOUNDARY_MARKER + word.decode(errors="replace")
        )
    )

    def count_text_tokens(text: bytes) -> int:
        words = text.replace(marker, b" ").removeprefix(b" ").split(b" ")
        return sum(map(count_cache.__getitem__, words)) if text else 0

    return count_text_tokens


def _make_word_token_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    scores = vocabulary.scores
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(
            piece, (len(piece), score, piece == vocabulary.unknown_piece)
        )
    automaton.make_automaton()
    known_chars = {piece for piece in scores if len(piece) == 1}
    unknown_char_entry = (1, min(scores.values()) - _UNKNOWN_PENALTY, True)

    def count_known(word: str) -> int:
        # Matches are ordered by end index, longest first, so a strict comparison breaks ties.
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        for last_index, (length, score, _) in automaton.iter(word):
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        return counts[-1]

    def count_with_unknowns(word: str) -> int:
        """Count tokens, fusing consecutive unknown pieces by tracking where each run starts."""
        best_scores = [0.0] + [-math.inf] * len(word)
        states = [(0, 0)] * (len(word) + 1)

        def count_prefix_tokens(end: int) -> int:
            count, run_start = states[end]
            unknown_run = word[run_start:end]
            use_byte_fallback = vocabulary.byte_fallback and unknown_run not in scores
            return count + (
                len(unknown_run.encode()) if use_byte_fallback else bool(unknown_run)
            )

        unknown_matches = [
            (i, unknown_char_entry) for i, c in enumerate(word) if c not in known_chars
        ]
        matches = sorted(
            [*automaton.iter(word), *unknown_matches], key=lambda match: match[0]
        )
        for last_index, (length, score, is_unknown) in matches:
            start, end = last_index + 1 - length, last_index + 1
            if score + best_scores[start] > best_scores[end]:
                best_scores[end] = score + best_scores[start]
                states[end] = (
                    states[start]
                    if is_unknown
                    else (count_prefix_tokens(start) + 1, end)
                )
        return count_prefix_tokens(len(word))

    def count_word_tokens(word: str) -> int:
        is_known = known_chars.issuperset(word) and vocabulary.unknown_piece not in word
        return count_known(word) if is_known else count_with_unknowns(word)

    return count_word_tokens
