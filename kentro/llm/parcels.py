"""Serialize phrase occurrences for a shuffle, as one payload per sender and shard.

As the shard count grows, each payload holds fewer occurrences, possibly just one. Payloads are
therefore sliced from whole batches, concatenated before decoding, and compressed with a shared
dictionary. This keeps the size and cost per occurrence nearly independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.arrays import run_start_mask
from kentro.llm.prefix_free import Parse, WindowConfig

_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("near", "<i2"), ("far", "<i2")]
)

# The dictionary is trained on at most 4 MB of excerpts and is capped at a quarter of their size.
_EXCERPTS, _EXCERPT_BYTES = 4096, 1024
_MIN_TRAINING_SAMPLES = 32


def train_compression_dict(sample_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary on the sample, or return empty bytes if it is too small.

    The dictionary affects only the compression ratio. Any text round-trips with any dictionary.
    """
    text_hash = F.xxhash64("text")
    offset_range = F.greatest(F.length("text") - _EXCERPT_BYTES, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(text_hash, offset_range).cast("int") + 1, _EXCERPT_BYTES
    )
    excerpts_df = (
        sample_df.select(excerpt.alias("text")).orderBy(text_hash).limit(_EXCERPTS)
    )
    excerpts = sorted(set(excerpts_df.toArrow()["text"].to_pylist()))
    dict_size = sum(map(len, excerpts)) // 4
    if len(excerpts) < _MIN_TRAINING_SAMPLES or dict_size < _EXCERPT_BYTES:
        return b""
    return zstandard.train_dictionary(dict_size, excerpts, k=200, d=6).as_bytes()


def encode_payloads(
    parse: Parse, shard_ids: np.ndarray, config: WindowConfig, compression_dict: bytes
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield each shard id with the serialized metadata and compressed text of its occurrences."""
    compressor = zstandard.ZstdCompressor(
        3, _load_compression_dict(compression_dict), write_dict_id=False
    )
    order = np.argsort(shard_ids, kind="stable")
    parse, shard_ids = parse[order], shard_ids[order]
    metadata = np.rec.fromarrays(
        [getattr(parse, name) for name in _OCCURRENCE_DTYPE.names], _OCCURRENCE_DTYPE
    )
    metadata = metadata.tobytes()
    text = memoryview(parse.text[config.covered(parse.near, parse.far)])

    boundaries = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(parse))
    lengths = (parse.far - parse.near).astype(np.int64) + config.window
    metadata_offsets = (boundaries * _OCCURRENCE_DTYPE.itemsize).tolist()
    text_offsets = np.append(0, np.cumsum(lengths))[boundaries].tolist()
    for i, shard_id in enumerate(shard_ids[boundaries[:-1]].tolist()):
        compressed = compressor.compress(text[text_offsets[i] : text_offsets[i + 1]])
        yield shard_id, metadata[
            metadata_offsets[i] : metadata_offsets[i + 1]
        ], compressed


class PayloadBuffer:
    """Buffer payloads of one window config for batch decoding. ``len()`` counts occurrences."""

    def __init__(self, config: WindowConfig, compression_dict: bytes):
        self.shape = config
        self._decompressor = zstandard.ZstdDecompressor(
            _load_compression_dict(compression_dict)
        )
        self._numbers = bytearray()
        self._text = bytearray()

    def __len__(self) -> int:
        return len(self._numbers) // _OCCURRENCE_DTYPE.itemsize

    def add(self, metadata: bytes, compressed_text: bytes) -> None:
        self._numbers += metadata
        self._text += self._decompressor.decompress(compressed_text)

    def drain(self) -> Parse:
        metadata = np.frombuffer(self._numbers, _OCCURRENCE_DTYPE)
        text = np.zeros((len(metadata), self.shape.width), np.uint8)
        is_covered = self.shape.covered(metadata["near"], metadata["far"])
        text[is_covered] = np.frombuffer(self._text, np.uint8)
        self._numbers, self._text = bytearray(), bytearray()
        return Parse.of(
            *(metadata[name] for name in _OCCURRENCE_DTYPE.names), text=text
        )


def _load_compression_dict(dict_bytes: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dict_bytes) if dict_bytes else None
