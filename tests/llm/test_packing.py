import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kentro.llm import queries
from kentro.llm.packing import (
    tokenize_into_pieces,
    pack_pieces,
    build_padded_sequences,
    plan_packs,
)
from kentro.llm.tokens import ids_to_bytes
from tests.llm.samples import EDGE_CASE_ROWS, read_texts, unpack_token_ids


def check_and_get_sequence_sizes(pieces, capacity):
    """Assert that sequence IDs and offsets are contiguous and no sequence exceeds ``capacity``.

    Return the token count of each sequence, keyed by sequence ID.
    """
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    assert max(sizes.values()) <= capacity
    return sizes


@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = plan_packs(Counter(lengths), 20)
    placed_counts = Counter()
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == sorted(
        pack_sizes
    )
    for pattern in patterns:
        placed_counts.update(
            {length: copies * pattern.packs for length, copies in pattern.contents}
        )
    assert placed_counts == Counter(lengths)


def test_trillion_equal_length_pieces_produce_one_pattern():
    assert plan_packs({4: 10**12}, 2048) == [(2048, ((4, 512),), 10**12 // 512)]


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_packs({9: 1}, 8)


def test_edge_case_rows_round_trip_through_packed_sequences(
    odd_docs, tokenizer_file, library_ids
):
    clashing_columns = {
        name: F.lit(name) for name in ("offset", "piece", "_rank", "_lane", "a.b")
    }
    tokenized = tokenize_into_pieces(
        odd_docs, tokenizer_file, 96, end_id=1
    ).withColumns(clashing_columns)
    packed = pack_pieces(tokenized, 96)
    pieces = packed.collect()
    sizes = check_and_get_sequence_sizes(pieces, 96)
    padded = build_padded_sequences(packed, 96, pad_id=7).collect()
    sequences = {row.sequence_id: unpack_token_ids(row.ids) for row in padded}
    for sequence_id, ids in sequences.items():
        padding = 0 if sizes[sequence_id].bit_count() == 1 else 96 - sizes[sequence_id]
        assert ids[sizes[sequence_id] :] == [7] * padding

    actual = Counter(
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    )
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*library_ids(text), 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 96])
            for start in range(0, len(ids), 96)
        )
    assert actual == expected


def test_power_of_two_length_sequence_is_not_padded(table):
    pieces = [(1, 0, 4, ids_to_bytes([5] * 4)), (2, 0, 5, ids_to_bytes([6] * 5))]
    packed = pack_pieces(
        table(pieces, "doc_id bigint, start bigint, length bigint, ids binary"), 6
    )
    sequences = sorted(
        unpack_token_ids(row.ids) for row in build_padded_sequences(packed, 6).collect()
    )
    assert sequences == [[5, 5, 5, 5], [6, 6, 6, 6, 6, 0]]


def test_empty_input(no_docs, tokenizer_file):
    assert pack_pieces(
        tokenize_into_pieces(no_docs, tokenizer_file, 96, end_id=1), 96
    ).isEmpty()


def test_job_packs_every_token_with_little_padding(spark, medium_dir, library_ids):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    expected = []
    for doc_id, text in read_texts(medium_dir).items():
        ids = [*library_ids(text), 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(ids_to_bytes(piece)), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sizes = check_and_get_sequence_sizes(pieces, 2048)
    assert sum(sizes.values()) > 0.99 * 2048 * len(sizes)
