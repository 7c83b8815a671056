"""Prefix-free parsing and suffix sorting, used by the tasks that remove duplicate substrings.

A *trigger* is a short string whose rolling hash is divisible by a modulus. A *phrase* runs up to
and including a trigger, so no phrase suffix is a prefix of another. Corpus suffixes therefore sort
by their phrase suffix first, and then by the suffix of the parse that follows (Boucher et al.,
"Prefix-Free Parsing for Building Big BWTs", 2019).

Only a suffix's leading bytes, its *window*, determine whether it is a duplicate. Wherever a window
would fit between two triggers, the text is reparsed with half the modulus. Every window thus
contains its phrase's closing trigger, equal windows share that trigger, and the work can be
partitioned by trigger.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from kentro.llm.arrays import rows_to_byte_strings, factorize_rows, run_start_mask

# The Karp-Rabin hash base, and an odd multiplier for bit mixing.
_BASE, _STIR = 0x01000193, 0x9E3779B1

# Moduli are the powers of two up to 2**15. The exponent and a distance are packed in a 16-bit key.
_LEVELS, _DISTANCE_BITS = 16, 12

# A text segment, as (doc_id, offset in the document, bytes).
Piece = tuple[int, int, bytes]
# Byte ranges of documents, as the parallel arrays doc_id, start and end.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Window and trigger lengths, in bytes."""

    window: int
    trigger: int

    def __post_init__(self) -> None:
        if not 0 < self.trigger <= self.window <= 1 << _DISTANCE_BITS:
            raise ValueError(
                f"need 0 < trigger <= window <= {1 << _DISTANCE_BITS} bytes"
            )

    @property
    def reach(self) -> int:
        """The maximum distance from the start of a window to its trigger."""
        return self.window - self.trigger

    @property
    def width(self) -> int:
        return self.reach + self.window

    def covered(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Return a mask of the columns covered by each phrase's windows.

        The windows start ``near`` to ``far`` bytes before the trigger.
        """
        offsets = np.arange(-self.reach, self.window, dtype=np.int16)
        return (offsets >= -far[:, None]) & (offsets < self.window - near[:, None])


@dataclass(frozen=True)
class Parse:
    """Phrase occurrences, stored as parallel arrays with one element per occurrence.

    The closing trigger is at ``position`` in the document. The phrase's windows start ``near`` to
    ``far`` bytes before it. Each row of ``text`` holds these windows: the phrase and the start of
    the parse that follows. The trigger is at column ``reach``, and both ends are zero-padded.
    """

    doc_id: np.ndarray
    position: np.ndarray
    near: np.ndarray
    far: np.ndarray
    text: np.ndarray

    _TYPES = (np.int64, np.int32, np.int16, np.int16)

    def __len__(self) -> int:
        return len(self.doc_id)

    def __getitem__(self, rows) -> Parse:
        return Parse(*(column[rows] for column in self._columns()))

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.doc_id, self.position, self.near, self.far, self.text

    @classmethod
    def of(cls, *metadata: np.ndarray, text: np.ndarray) -> Parse:
        return cls(
            *(column.astype(dtype) for column, dtype in zip(metadata, cls._TYPES)), text
        )

    @classmethod
    def joined(cls, parses: Sequence[Parse]) -> Parse:
        return cls(*map(np.concatenate, zip(*(parse._columns() for parse in parses))))

    def trigger_keys(self, config: WindowConfig) -> np.ndarray:
        return hash_rows(self.text[:, config.reach : config.window])

    def pieces(self, config: WindowConfig) -> Iterator[Piece]:
        """Yield the text segment that spans exactly the windows of each occurrence."""
        metadata = (column.tolist() for column in self._columns()[:-1])
        for doc_id, position, near, far, text in zip(*metadata, self.text):
            yield doc_id, position - far, text[
                config.reach - far : config.width - near
            ].tobytes()


def hash_rows(text: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row.

    Hashes are used only for partitioning; equality is decided by comparing bytes.
    """
    coefficients = np.random.PCG64(0).random_raw(text.shape[1])
    return (np.einsum("ij,j->i", text, coefficients) >> np.uint64(1)).astype(np.int64)


def parse_texts(pieces: Sequence[Piece], config: WindowConfig) -> Parse:
    """Parse text segments into phrase occurrences. Each must be at least one window long."""
    doc_ids, offsets, texts = zip(*pieces)
    padding = bytes(config.reach)
    padded = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    lengths = np.array([len(text) for text in texts])
    piece_starts = np.cumsum(lengths) - lengths
    window_ends = piece_starts + lengths - config.window + 1

    distances = _trigger_distances(
        padded[config.reach : len(padded) - config.reach], config
    )
    is_boundary = np.ones(len(distances) + 1, bool)
    is_boundary[1:-1] = distances[1:] + 1 != distances[:-1]
    is_boundary[piece_starts] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    piece_index = np.searchsorted(piece_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[piece_index]
    first = boundaries[:-1][in_bounds]
    last = boundaries[1:][in_bounds] - 1
    piece_index = piece_index[in_bounds]

    trigger_starts = first + distances[first]
    near = (trigger_starts - last).astype(np.int16)
    far = (trigger_starts - first).astype(np.int16)
    text = sliding_window_view(padded, config.width)[trigger_starts]
    text *= config.covered(near, far)
    position = trigger_starts + (np.array(offsets) - piece_starts)[piece_index]
    return Parse.of(np.array(doc_ids)[piece_index], position, near, far, text=text)


def _trigger_distances(text: np.ndarray, config: WindowConfig) -> np.ndarray:
    """Return the offset of the first trigger in each window, at the largest modulus that has one."""
    hashes = _rolling_hashes(text, config.trigger)
    hashes = ((hashes ^ hashes >> 15) * np.uint32(_STIR) >> 16).astype(np.uint16)
    levels = _LEVELS - np.bitwise_count(hashes ^ (hashes - np.uint16(1)))
    keys = levels.astype(np.uint16) << _DISTANCE_BITS
    scanned = 1
    while scanned <= config.reach:
        step = min(scanned, config.reach + 1 - scanned)
        keys = np.minimum(keys[:-step], keys[step:] + np.uint16(step))
        scanned = scanned + step
    return keys & (1 << _DISTANCE_BITS) - 1


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``length``-byte substring by recursive doubling."""
    if length == 1:
        return text.astype(np.uint32)
    tail_length = 1 if length % 2 else length // 2
    head_hashes = _rolling_hashes(text, length - tail_length)
    tail_hashes = text if length % 2 else head_hashes
    return (
        head_hashes[:-tail_length] * np.uint32(pow(_BASE, tail_length, 1 << 32))
        + tail_hashes[length - tail_length :]
    )


def deduplicate_occurrences(parse: Parse, config: WindowConfig) -> tuple[Parse, Spans]:
    """Return the earliest of each set of identical occurrences, and the spans of the duplicates."""
    _, text_ids = factorize_rows(parse.text)
    dedup_keys = (
        text_ids.astype(np.int64) << _DISTANCE_BITS | parse.near
    ) << _DISTANCE_BITS | parse.far
    order = np.lexsort((parse.position, parse.doc_id, dedup_keys))
    is_earliest = run_start_mask(dedup_keys[order])
    duplicates = order[~is_earliest]
    spans = _windows_to_spans(
        parse, duplicates, parse.near[duplicates], parse.far[duplicates], config
    )
    return parse[order[is_earliest]], spans


def find_repeated_spans(parse: Parse, config: WindowConfig) -> Spans:
    """Return the spans of windows that duplicate an earlier window.

    Equal windows form a run in suffix order, and all but the earliest of each run are duplicates.
    """
    _, trigger_ids, counts = np.unique(parse.trigger_keys(config), False, True, True)
    parse = parse[counts[trigger_ids] > 1]
    corpus_ranks = np.argsort(np.lexsort((parse.position, parse.doc_id)))
    is_duplicate = np.zeros((config.reach + 3, len(parse)), bool)
    for distance, rows, is_run_start in iter_corpus_suffix_array(parse, config):
        ranks = corpus_ranks[rows]
        earliest_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))
        is_duplicate[distance + 1, rows] = (
            ranks > earliest_ranks[np.cumsum(is_run_start) - 1]
        )
    rows, boundaries = np.nonzero((is_duplicate[1:] != is_duplicate[:-1]).T)
    return _windows_to_spans(
        parse, rows[::2], boundaries[::2], boundaries[1::2] - 1, config
    )


def iter_corpus_suffix_array(
    parse: Parse, config: WindowConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the corpus suffix array, in one section per distance from the closing trigger.

    Each section has the distance, the occurrence indices sorted by the suffix starting at that
    distance, and a mask of the windows that differ from the previous one. Suffixes are sorted by
    their dictionary rank up to the trigger, and by their raw bytes from there on.
    """
    parse_order, lcp = _parse_suffix_array(parse.text[:, config.reach :])
    dictionary, phrase_ids = factorize_rows(parse.text[:, : config.window])
    near = parse.near[parse_order]
    far = parse.far[parse_order]
    phrase_ids = phrase_ids[parse_order]
    for distance, ranks in enumerate(_dictionary_suffix_ranks(dictionary, config)):
        indices = np.flatnonzero((near <= distance) & (distance <= far))
        sort_keys = np.sort(ranks[phrase_ids[indices]] << 32 | indices)
        indices = sort_keys & 0xFFFFFFFF
        continuation_ids = np.cumsum(lcp < config.window - distance, dtype=np.int32)
        yield distance, parse_order[indices], run_start_mask(
            sort_keys >> 32, continuation_ids[indices]
        )


def _parse_suffix_array(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the parse and its longest common prefix (LCP) array, in bytes.

    ``prefixes`` holds up to one window of raw bytes from each trigger. These bytes are sorted
    directly, rather than phrase ids.
    """
    order = (
        pc.array_sort_indices(rows_to_byte_strings(prefixes))
        .to_numpy()
        .astype(np.int64)
    )
    prefixes, is_mismatch = prefixes[order], np.ones(
        (len(prefixes), prefixes.shape[1] + 1), bool
    )
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :-1])
    return order, is_mismatch.argmax(axis=1).astype(np.int16)


def _dictionary_suffix_ranks(
    dictionary: np.ndarray, config: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield the phrases' inverse suffix array for each suffix length. Equal suffixes share a rank.

    Each length's order is induced from the previous one by a stable sort on the leading byte.
    """
    ranks = pc.rank(
        rows_to_byte_strings(dictionary[:, config.reach :]), tiebreaker="dense"
    ).to_numpy()
    ranks = ranks.astype(np.int64)
    order = np.argsort(ranks, kind="stable")
    sorted_ranks = ranks[order]
    yield ranks
    for column in np.ascontiguousarray(dictionary[:, : config.reach].T)[::-1]:
        leading_bytes = column[order]
        byte_order = np.argsort(leading_bytes, kind="stable")
        order = order[byte_order]
        sorted_ranks = np.cumsum(
            run_start_mask(leading_bytes[byte_order], sorted_ranks[byte_order])
        )
        ranks = np.empty_like(ranks)
        ranks[order] = sorted_ranks
        yield ranks


def _windows_to_spans(
    parse: Parse,
    rows: np.ndarray,
    near: np.ndarray,
    far: np.ndarray,
    config: WindowConfig,
) -> Spans:
    """Return the byte spans covered by the given windows, merging overlapping or adjacent spans."""
    doc_ids, doc_indices = np.unique(parse.doc_id[rows], return_inverse=True)
    global_positions = doc_indices << 32 | parse.position[rows]
    starts = np.sort(global_positions - far)
    ends = np.sort(global_positions - near + config.window)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return doc_ids[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)
