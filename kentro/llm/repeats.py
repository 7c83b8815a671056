"""Exact substring deduplication across a corpus, using prefix-free parsing and suffix sorting."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kentro.arrow import arrow_schema
from kentro.llm.arrays import run_start_mask
from kentro.llm.corpus import (
    rows_to_record_batch,
    bind_once,
    materialize_with_small_batches,
    deduplicate_by_key,
    rows_of,
    select_text_bytes,
    text_or_empty,
)
from kentro.llm.parcels import PayloadBuffer, train_compression_dict, encode_payloads
from kentro.llm.prefix_free import (
    Parse,
    Piece,
    WindowConfig,
    Spans,
    deduplicate_occurrences,
    parse_texts,
    find_repeated_spans,
    hash_rows,
)
from kentro.operators.skew import get_task_count
from kentro.storage import materialize, preferring

_SHORT_TRIGGER_BYTES = 16

# Target size of a batch of occurrences that is deduplicated and shuffled together.
_BATCH_BYTES = 8 << 20

# Expected sample count for a trigger right at the split threshold, and the maximum number of
# triggers to split. Missing a frequent trigger slows its task but does not affect the result.
_SAMPLED_PER_TRIGGER = 100
_SPLIT_TRIGGERS = 1_000_000

# Maximum shards sorted sequentially per task. One task per shard is too many for a large corpus.
_TASK_SHARDS = 32

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_PARCELS = "shard int, level int, numbers binary, text binary, spans binary"
_SPANS = "doc_id bigint, start int, end int"


class _CorpusStats(NamedTuple):
    """Total text size, sorted frequent trigger keys per level, and the compression dictionary."""

    corpus_bytes: int
    frequent: list[np.ndarray]
    codebook: bytes


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id`` and sorted, maximal byte ``spans`` for each document with repeated text.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also starts earlier, either
    in a document with a smaller id or in the same document. Substrings may overlap but never cross
    document boundaries. Ids must be unique.

    Suffixes are partitioned by their closing trigger and sorted in shards of about ``shard_bytes``
    of text. Identical occurrences are deduplicated before the shuffle. To limit skew, text around a
    trigger that is frequent in distinct contexts is reparsed with half-window triggers and, if
    needed, full-window triggers, whose contexts cannot differ. The result is materialized eagerly
    so that shuffle files can be freed and a later executor loss does not recompute the sort.
    """
    spark = docs.sparkSession
    half_window = (min_bytes + 1) // 2
    trigger_sizes = sorted(
        {min(_SHORT_TRIGGER_BYTES, half_window), half_window, min_bytes}
    )
    configs = [WindowConfig(min_bytes, trigger_size) for trigger_size in trigger_sizes]
    texts = select_text_bytes(docs).filter(F.length("text") >= min_bytes)
    texts = texts.select("doc_id", F.lit(0).alias("offset"), "text")

    stats = spark.sparkContext.broadcast(
        _collect_corpus_stats(texts, configs, max(shard_bytes // min_bytes, 1))
    )
    num_shards = max(get_task_count(spark), -(-stats.value.corpus_bytes // shard_bytes))
    num_tasks = -(-num_shards // min(num_shards // get_task_count(spark), _TASK_SHARDS))
    payload_schema = arrow_schema(_PARCELS)
    span_schema = arrow_schema(_SPANS)

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, frequent_keys, codebook = stats.value
        for level, parse in _batch_parses(
            _iter_refined_parses(_rows(batches), configs, frequent_keys)
        ):
            yield rows_to_record_batch(
                _build_shuffle_rows(parse, level, configs[level], num_shards, codebook),
                payload_schema,
            )

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [PayloadBuffer(config, stats.value.codebook) for config in configs]
        for _, payloads in groupby(_rows(batches), itemgetter(0)):
            for spans in _find_shard_spans(payloads, buffers):
                yield pa.record_batch(list(spans), schema=span_schema)

    partitioned = texts.mapInArrow(emit_payloads, _PARCELS).repartitionById(
        num_tasks, F.col("shard") % num_tasks
    )
    spans = partitioned.sortWithinPartitions("shard").mapInArrow(emit_spans, _SPANS)
    with preferring(spark, _FREE_SHUFFLES):
        return materialize_with_small_batches(_merge_overlapping_spans(spans))


def remove_repeats(docs: DataFrame, min_bytes: int = 100, **options: int) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` bytes.

    ``spans`` comes from ``find_repeats``. The first occurrence of a substring is kept unless other
    repeats cover it. Null text is treated as empty, and long texts are parsed in overlapping
    chunks. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = select_text_bytes(deduplicate_by_key(docs))
    return _join_spans(texts, find_repeats(texts, min_bytes, **options)).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("text"), F.col("spans")).cast("binary").alias("kept"),
    )


def strip_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeated substrings from ``text``, leaving the other columns unchanged.

    A character is removed only if all its bytes are repeated, so the text remains valid UTF-8.
    Fully repeated documents are dropped, while texts that were already null or empty are preserved.
    Other edge cases are handled as in ``remove_repeats``.
    """
    docs = deduplicate_by_key(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = _join_spans(rows, find_repeats(docs, min_bytes)).withColumn(
        "text", F.col("row.text")
    )
    text = text_or_empty().cast("binary")
    spans = F.col("spans")
    remaining_text = bind_once(
        text, lambda raw: _remove_spans(raw, _align_spans_to_utf8(raw, spans))
    )
    is_fully_repeated = F.exists(
        spans, lambda span: span["end"] - span["start"] == F.octet_length("text")
    )
    stripped_row = F.col("row").withField(
        "text", F.when(F.col("text").isNotNull(), remaining_text)
    )
    return (
        joined.filter(~is_fully_repeated)
        .select(stripped_row.alias("row"))
        .select("row.*")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in rows_of(batch))


def _iter_parses(texts: Iterable[Piece], config: WindowConfig) -> Iterator[Parse]:
    """Parse texts in chunks small enough to fit a batch even if every byte starts a phrase."""
    pieces = []
    size = 0
    step = max(_BATCH_BYTES // config.width, config.window)
    for doc_id, offset, text in texts:
        for start in range(0, len(text) - config.window + 1, step):
            piece = text[start : start + step + config.window - 1]
            pieces.append((doc_id, offset + start, piece))
            size += len(piece)
            if size >= step:
                yield parse_texts(pieces, config)
                pieces, size = [], 0
    if pieces:
        yield parse_texts(pieces, config)


def _iter_refined_parses(
    texts: Iterable[Piece],
    configs: Sequence[WindowConfig],
    frequent_keys: Sequence[np.ndarray],
    level: int = 0,
) -> Iterator[tuple[int, Parse]]:
    """Yield ``(level, parse)``, reparsing occurrences of frequent triggers at the next level."""
    for parse in _iter_parses(texts, configs[level]):
        if level < len(frequent_keys):
            keys = parse.trigger_keys(configs[level])
            level_keys = frequent_keys[level]
            is_frequent = (
                level_keys.take(np.searchsorted(level_keys, keys), mode="clip") == keys
            )
            frequent_pieces = parse[is_frequent].pieces(configs[level])
            yield from _iter_refined_parses(
                frequent_pieces, configs, frequent_keys, level + 1
            )
            parse = parse[~is_frequent]
        yield level, parse


def _collect_corpus_stats(
    texts: DataFrame, configs: Sequence[WindowConfig], max_rows: int
) -> _CorpusStats:
    """Collect the corpus size, frequent triggers and compression dictionary.

    A trigger is frequent if it has more than ``max_rows`` distinct occurrences. Frequent triggers
    and the dictionary are derived from a sample, which affects performance but not the result.
    """
    observation = Observation()
    fraction = min(_SAMPLED_PER_TRIGGER / max_rows, 1.0)
    frequent_keys = []
    observed = texts.observe(observation, F.sum(F.length("text")).alias("bytes"))
    sample = materialize(observed.sample(fraction, seed=0))

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, parse in _iter_refined_parses(
            _rows(batches), configs, frequent_keys
        ):
            if level == len(frequent_keys):
                keys = parse.trigger_keys(configs[level])
                yield pa.record_batch({"key": keys, "text": hash_rows(parse.text)})

    for _ in configs[:-1]:
        occurrences = sample.mapInArrow(
            emit_occurrences, "key bigint, text bigint"
        ).distinct()
        counts = (
            occurrences.groupBy("key")
            .count()
            .filter(F.col("count") > fraction * max_rows)
        )
        keys = (
            counts.orderBy(F.desc("count"), "key")
            .limit(_SPLIT_TRIGGERS)
            .toArrow()["key"]
        )
        if not len(keys):
            break
        frequent_keys.append(np.sort(keys.to_numpy()))
    return _CorpusStats(
        observation.get["bytes"] or 0, frequent_keys, train_compression_dict(sample)
    )


def _batch_parses(parses: Iterable[tuple[int, Parse]]) -> Iterator[tuple[int, Parse]]:
    pending, sizes = defaultdict(list), Counter()
    for level, parse in parses:
        pending[level].append(parse)
        sizes[level] += parse.text.nbytes
        if sizes[level] >= _BATCH_BYTES:
            yield level, _drain_parses(pending[level])
            sizes[level] = 0
    yield from (
        (level, _drain_parses(parts)) for level, parts in pending.items() if parts
    )


def _drain_parses(parts: list[Parse]) -> Parse:
    combined = Parse.joined(parts)
    parts.clear()
    return combined


def _build_shuffle_rows(
    parse: Parse, level: int, config: WindowConfig, num_shards: int, codebook: bytes
) -> Iterator[tuple]:
    """Yield shuffle rows, sharding distinct occurrences by trigger and duplicate spans by document."""
    parse, duplicate_spans = deduplicate_occurrences(parse, config)
    for shard, numbers, text in encode_payloads(
        parse, parse.trigger_keys(config) % num_shards, config, codebook
    ):
        yield shard, level, numbers, text, None
    span_table = np.stack(duplicate_spans, axis=1)
    for shard, indices in _group_indices_by_value(
        hash_rows(duplicate_spans[0][:, None].view(np.uint8)) % num_shards
    ):
        yield shard, level, None, None, span_table[indices].tobytes()


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(run_start_mask(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def _find_shard_spans(
    payloads: Iterable[tuple], buffers: Sequence[PayloadBuffer]
) -> Iterator[Spans]:
    """Yield the repeated spans for one shard.

    Occurrences from different map tasks are deduplicated incrementally to bound memory use.
    """
    distinct = [buffer.drain() for buffer in buffers]
    span_buffer = bytearray()
    for _, level, numbers, text, spans in payloads:
        if spans is not None:
            span_buffer += spans
            if len(span_buffer) > _BATCH_BYTES:
                yield _drain_spans(span_buffer)
            continue
        buffer = buffers[level]
        buffer.add(numbers, text)
        if len(buffer) > max(
            len(distinct[level]), 3 * _BATCH_BYTES // buffer.shape.width
        ):
            combined = Parse.joined([distinct[level], buffer.drain()])
            distinct[level], duplicate_spans = deduplicate_occurrences(
                combined, buffer.shape
            )
            yield duplicate_spans
    yield _drain_spans(span_buffer)
    for deduplicated, buffer in zip(distinct, buffers):
        if len(deduplicated) or len(buffer):
            yield find_repeated_spans(
                Parse.joined([deduplicated, buffer.drain()]), buffer.shape
            )


def _drain_spans(span_buffer: bytearray) -> Spans:
    spans = tuple(np.frombuffer(bytes(span_buffer), np.int64).reshape(-1, 3).T)
    span_buffer.clear()
    return spans


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently, so a gap is where a start exceeds the previous end.
    """
    endpoints = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
            ),
            _span_struct,
        )

    return endpoints.select(
        "doc_id", bind_once(F.struct("starts", "ends"), merge_intervals).alias("spans")
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _join_spans(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    return rows.join(repeats, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, without UTF-8 validation."""

    def get_remaining_segments(removed_spans: Column) -> Column:
        return F.zip_with(
            F.array_prepend(removed_spans["end"], 0),
            F.array_append(removed_spans["start"], F.length(text)),
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(spans, get_remaining_segments), "")


def _align_spans_to_utf8(text: Column, spans: Column) -> Column:
    """Shrink spans until they neither start nor end at a UTF-8 continuation byte."""

    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(position: Column) -> Column:
            return F.when(
                ~F.substring(text, position + 1, 1).between(b"\x80", b"\xbf"), position
            )

        return F.coalesce(
            *(boundary_or_null(offset + step * shift) for shift in range(4)), offset
        )

    aligned = F.transform(
        spans,
        lambda s: _span_struct(
            find_boundary(s["start"], 1), find_boundary(s["end"], -1)
        ),
    )
    return F.filter(aligned, lambda span: span["start"] < span["end"])
