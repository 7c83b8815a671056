"""Pack documents into training sequences with shortest-pack-first histogram packing.

The packing plan uses only the histogram of lengths (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021), so its cost does not depend on the number of documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.functions.geometry import truncated_divide
from kentro.llm.corpus import (
    flat_map_rows,
    add_shuffled_offsets,
    use_small_arrow_batches,
    select_text_bytes,
)
from kentro.llm.tokens import ID_BYTES, make_document_encoder, ids_to_bytes
from kentro.operators.skew import skew_safe_join
from kentro.storage import stored

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = (
    "length bigint, _first_rank bigint, _end_rank bigint, _first_sequence bigint, "
    "_first_offset bigint, _copies bigint"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, with ordered ``(length, copies)`` pairs as contents."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, copies: int, num_packs: int) -> PackingPattern:
        used = self.used + length * copies
        contents = self.contents
        if contents and contents[-1][0] == length:
            contents, copies = contents[:-1], copies + contents[-1][1]
        return PackingPattern(used, (*contents, (length, copies)), num_packs)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split each into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``. Null or empty text produces only the end token, and long text is
    never truncated. Every row is tokenized, so duplicate rows are kept and a null ``doc_id`` stays
    null. Other columns are ignored, and empty input produces empty output.
    """
    encode = make_document_encoder(docs_df.sparkSession, tokenizer_file, end_id)

    def split_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        token_ids = encode(text)
        num_tokens = len(token_ids) // ID_BYTES
        for start in range(0, num_tokens, capacity):
            piece = token_ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
            yield doc_id, start, len(piece) // ID_BYTES, num_tokens, piece

    return flat_map_rows(select_text_bytes(docs_df), split_document, _PIECES_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``tokenize_into_pieces`` a zero-based ``sequence_id`` and an ``offset``.

    Pieces are contiguous within a sequence. Pieces of equal length are interchangeable, so they
    fill that length's slots in the plan by their rank in a deterministic random order. That ranking
    is the only step that shuffles them. Other columns are preserved.
    """
    with use_small_arrow_batches(pieces_df.sparkSession):
        pieces_df = stored(pieces_df.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots_df = create_small_dataframe(
        pieces_df.sparkSession,
        _iter_slots(plan_packs(histogram, capacity)),
        _SLOTS_SCHEMA,
    )
    keyed_df = pieces_df.select(
        "doc_id", "start", "length", F.struct("*").alias("piece")
    )
    ranked_df = add_shuffled_offsets(
        keyed_df, "length", ["doc_id", "start"], F.lit(1), "_rank"
    )
    slot_index = F.col("_rank") - F.col("_first_rank")
    return (
        skew_safe_join(ranked_df, slots_df, ["length"])
        .filter((slot_index >= 0) & (F.col("_rank") < F.col("_end_rank")))
        .select(
            "piece.*",
            (
                F.col("_first_sequence")
                + truncated_divide(slot_index, F.col("_copies"))
            ).alias("sequence_id"),
            (
                F.col("_first_offset") + slot_index % F.col("_copies") * F.col("length")
            ).alias("offset"),
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack, opening a new pack when none has room."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} ids")
    pattern_heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pattern_heap and pattern_heap[0].used + length <= capacity:
            pattern = heapq.heappop(pattern_heap)
            assigned = min(remaining, pattern.packs)
            heapq.heappush(pattern_heap, pattern.extended(length, 1, assigned))
            if assigned < pattern.packs:
                heapq.heappush(
                    pattern_heap, pattern._replace(packs=pattern.packs - assigned)
                )
            remaining -= assigned
        # A new pack stays the shortest until it has no room for another piece of this length.
        full_packs, remainder = divmod(remaining, capacity // length)
        for copies, num_packs in ((capacity // length, full_packs), (remainder, 1)):
            if copies and num_packs:
                heapq.heappush(
                    pattern_heap,
                    PackingPattern(0, (), 0).extended(length, copies, num_packs),
                )
    return sorted(pattern_heap, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the rank range, first sequence and offset for each piece length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for _, contents, num_packs in patterns:
        offset = 0
        for length, copies in contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * num_packs
            yield length, first_rank, next_rank[length], first_sequence, offset, copies
            offset += length * copies
        first_sequence += num_packs


def build_padded_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build training rows of ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity).cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            token_ids, padded_length * ID_BYTES, F.lit(ids_to_bytes([pad_id]))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
