import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.llm import queries, repeats
from kentro.llm.corpus import select_text_bytes
from kentro.llm.parcels import PayloadBuffer, train_compression_dict, encode_payloads
from kentro.llm.prefix_free import (
    WindowConfig,
    iter_corpus_suffix_array,
    deduplicate_occurrences,
    parse_texts,
    find_repeated_spans,
)
from kentro.llm.repeats import remove_repeats, strip_repeats
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_texts

CORPUS_STRATEGY = st.lists(
    st.text("ab\0", min_size=12, max_size=90), min_size=1, max_size=5
)
SHAPE_STRATEGY = st.sampled_from(
    [
        WindowConfig(1, 1),
        WindowConfig(5, 3),
        WindowConfig(7, 2),
        WindowConfig(12, 6),
        WindowConfig(9, 9),
    ]
)


def _parse(texts, config):
    return parse_texts([(i, 0, text.encode()) for i, text in enumerate(texts)], config)


def _assert_matches_brute_force(result, texts, window):
    expected = brute_force.repeated_spans(texts, window)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(span) for span in row.spans] == expected[row.doc_id]
        assert row.kept == brute_force.remove_spans(
            texts[row.doc_id], expected[row.doc_id]
        )


@given(CORPUS_STRATEGY, SHAPE_STRATEGY)
@settings(deadline=None)
def test_suffix_array_lists_every_window_once_in_sorted_order(texts, config):
    parse, actual_starts = _parse(texts, config), []
    for distance, rows, is_new in iter_corpus_suffix_array(parse, config):
        starts = list(
            zip(parse.doc_id[rows].tolist(), (parse.position[rows] - distance).tolist())
        )
        windows = [
            texts[doc_id][start : start + config.window] for doc_id, start in starts
        ]
        assert windows == sorted(windows)
        assert is_new.tolist() == [a != b for a, b in zip([None, *windows], windows)]
        actual_starts += starts
    counts = (len(text) - config.window + 1 for text in texts)
    expected_starts = [
        (doc_id, start) for doc_id, count in enumerate(counts) for start in range(count)
    ]
    assert sorted(actual_starts) == expected_starts


@given(CORPUS_STRATEGY, SHAPE_STRATEGY, st.booleans())
@settings(deadline=None)
def test_sharding_by_trigger_key_matches_brute_force(texts, config, as_windows):
    parse = _parse(texts, config)
    if as_windows:
        pieces, config = list(parse.pieces(config)), WindowConfig(
            config.window, config.window
        )
        parse = parse_texts(pieces, config)
    parse, duplicate_spans = deduplicate_occurrences(parse, config)
    shards = parse.trigger_keys(config) % 3
    spans = [
        duplicate_spans,
        *(find_repeated_spans(parse[shards == shard], config) for shard in range(3)),
    ]
    actual = {
        (d, pos)
        for d, start, end in np.hstack(spans).T.tolist()
        for pos in range(start, end)
    }
    expected = brute_force.repeated_spans(dict(enumerate(texts)), config.window)
    assert actual == {
        (d, pos)
        for d, doc_spans in expected.items()
        for span in doc_spans
        for pos in range(*span)
    }


@given(CORPUS_STRATEGY, SHAPE_STRATEGY, st.sampled_from([b"", b"abba\0" * 20]))
@settings(deadline=None)
def test_payloads_round_trip_occurrences_per_shard(texts, config, compression_dict):
    parse = _parse(texts, config)
    buffer = PayloadBuffer(config, compression_dict)
    shards = parse.trigger_keys(config) % 5
    seen_shards = []
    for shard, numbers, text in encode_payloads(
        parse, shards, config, compression_dict
    ):
        buffer.add(numbers, text)
        np.testing.assert_equal(vars(buffer.drain()), vars(parse[shards == shard]))
        seen_shards.append(shard)
    assert seen_shards == np.unique(shards).tolist()


def test_compression_dict_shrinks_single_occurrence_payloads(spark):
    sample = select_text_bytes(
        documents(spark, [(i, generate_text(300, seed=i)) for i in range(100)])
    )
    config = WindowConfig(100, 16)
    compression_dict = train_compression_dict(sample)
    parse = _parse([generate_text(2000, seed=500)], config)

    def get_encoded_size(compression_dict):
        return sum(
            len(text)
            for _, _, text in encode_payloads(
                parse, np.arange(len(parse)), config, compression_dict
            )
        )

    assert get_encoded_size(compression_dict) < 0.9 * get_encoded_size(b"")
    assert train_compression_dict(sample.limit(3)) == b""


@pytest.mark.parametrize("filler", ["a", "\0", "ab", "é"])
def test_trains_compression_dict_on_low_entropy_texts(spark, filler):
    rows = [(i, filler * (100 + 7 * i)) for i in range(60)]
    assert train_compression_dict(select_text_bytes(documents(spark, rows)))


def test_spans_match_hand_computed_values(spark):
    shared = generate_text(60, seed=9).encode("ascii", "ignore").decode()[:100]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared}]"),
        (3, f"({shared[:99]})"),
        (4, shared[:50]),
        (5, shared[50:]),
        (6, "a" * 150),
        (7, shared + shared),
    ]
    actual = {
        row.doc_id: row.spans
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == {
        1: [],
        2: [(1, 101)],
        3: [],
        4: [],
        5: [],
        6: [(1, 150)],
        7: [(0, 200)],
    }


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 20])
def test_matches_brute_force_with_frequent_passages_and_small_batches(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(repeats, "_BATCH_BYTES", 4_000)
    line = generate_text(12, seed=0)
    passage = generate_text(40, seed=1)
    texts = {
        i: f"{generate_text(9, 10 + i)} {line} {generate_text(9, 500 + i)} {passage * (i % 2)}"
        for i in range(90)
    }
    texts |= dict.fromkeys(range(100, 140), generate_text(50, seed=2))
    docs = documents(spark, texts.items())
    pieces = select_text_bytes(docs).selectExpr("doc_id", "0", "text")
    configs = [WindowConfig(100, trigger) for trigger in (16, 50, 100)]
    frequent = repeats._collect_corpus_stats(
        pieces, configs, shard_bytes // 100
    ).frequent
    assert len(frequent) == (2 if shard_bytes == 2_000 else 0)
    _assert_matches_brute_force(
        remove_repeats(docs, shard_bytes=shard_bytes), texts, 100
    )


def test_edge_case_rows(odd_docs):
    _assert_matches_brute_force(remove_repeats(odd_docs), EDGE_CASE_TEXTS, 100)


def test_empty_input(no_docs):
    assert remove_repeats(no_docs).isEmpty()


def test_strip_repeats_preserves_multibyte_characters_and_other_columns(spark):
    # On each side of the passage, the characters in documents 1 and 2 differ but share the
    # UTF-8 byte adjacent to it.
    passage = generate_text(30, seed=7)
    rows = [(1, f"é{passage}é"), (2, f"ĩ{passage}è"), (3, passage), (4, None), (5, "")]
    docs = documents(spark, rows)
    stripped = strip_repeats(docs)
    assert stripped.dtypes == docs.dtypes
    actual = {row.doc_id: (row.text, row.spans) for row in stripped.collect()}
    expected_texts = {1: rows[0][1], 2: "ĩè", 4: None, 5: ""}
    assert actual == {
        doc_id: (text, "spans") for doc_id, text in expected_texts.items()
    }


def test_job_matches_brute_force_for_every_document(spark, small_dir):
    texts = read_texts(small_dir)
    expected = set()
    for doc_id, spans in brute_force.repeated_spans(texts, 100).items():
        size = len(texts[doc_id].encode())
        remaining = brute_force.remove_spans(texts[doc_id], spans)
        expected.add(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    actual = queries.repeated_passages(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
