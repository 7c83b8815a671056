"""Token ids stored in Arrow IPC files as fixed-length sequences that a trainer can memory-map.

A file is an Arrow stream of fixed-size batches, followed by a footer that indexes them. Each row
has the fixed-size lists ``input_ids`` and ``attention_mask``, and the ``doc_ids`` and
``doc_ends`` of the documents that end in it. Files are uncompressed to allow zero-copy reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.arrow import arrow_schema
from kentro.llm import task_files
from kentro.llm.corpus import (
    rows_to_record_batch,
    materialize_with_small_batches,
    rows_of,
    select_text_bytes,
)
from kentro.llm.tokens import (
    ID_BYTES,
    ID_DTYPE,
    make_document_encoder,
    get_max_token_id,
)
from kentro.operators.skew import with_running_total, get_task_count
from kentro.sinks.files import require_path_absent

_FILES_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, n_sequences bigint"
_MANIFEST_SCHEMA = f"{_FILES_SCHEMA}, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings. Files roll over after the document that reaches ``file_tokens``."""

    sequence_length: int = 2048
    batch_rows: int = 512
    file_tokens: int = 1 << 28
    pad_id: int = 0


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize documents into a new directory in ascending ``doc_id`` order; return the manifest.

    Documents are packed across sequence boundaries. Only a file's last sequence is padded, and
    the padding is masked out. Ids are 16-bit if the vocabulary allows it, and 32-bit otherwise.

    A null or empty text is encoded as just ``end_id``, and long texts are never truncated. Every
    row is written: duplicate ids are adjacent in a deterministic order, and null ids sort first.
    Other columns are ignored. Empty input produces an empty manifest and no data files.
    """
    spark = docs.sparkSession
    require_path_absent(spark, output_dir)
    data_dir = storage.qualify_path(spark, f"{output_dir}/data")
    encode = make_document_encoder(spark, tokenizer_file, end_id)
    fits_uint16 = max(get_max_token_id(tokenizer_file), end_id, layout.pad_id) < 2**16
    id_type = np.uint16 if fits_uint16 else np.uint32
    output_schema = arrow_schema(_FILES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (doc_id, encode(text))
            for batch in batches
            for doc_id, text in rows_of(batch)
        )
        for first_doc in encoded:
            documents = _take_documents_for_file(
                chain([first_doc], encoded), layout.file_tokens
            )
            yield rows_to_record_batch(
                [_write_file(_iter_batches(documents, layout, id_type), data_dir)],
                output_schema,
            )

    # Sort before tokenizing, so that sampling for the range bounds does not run the tokenizer.
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = select_text_bytes(docs).repartitionByRange(
        get_task_count(spark), *sort_keys
    )
    files = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _FILES_SCHEMA
    )
    files = materialize_with_small_batches(
        files.withColumn("_place", F.monotonically_increasing_id())
    )
    manifest = with_running_total(files, ["_place"], "n_tokens", "start").drop("_place")
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ``file`` in ``data/`` with its id range, counts and token offset ``start``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    data_dir = storage.qualify_path(spark, f"{input_dir}/data")
    output_schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, start in chain.from_iterable(map(rows_of, batches)):
            with TokenFile(f"{data_dir}/{file_name}") as file:
                yield from (
                    rows_to_record_batch(rows, output_schema)
                    for rows in file.documents(start)
                )

    files = read_manifest(spark, input_dir).select("file", "start")
    return files.repartition(get_task_count(spark), "start").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Does not require a Spark session."""

    def __init__(self, path: str):
        self._source = task_files.open_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = len(self._reader.get_batch(0))
        last_index = self._reader.num_record_batches - 1
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's ids and bit-packed mask. Both are zero-copy for a local file."""
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int) -> Iterator[list[tuple]]:
        """For each batch, yield ``(doc_id, start, n_tokens, ids)`` of documents that end in it."""
        buffer = bytearray()
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            sequences = batch["input_ids"]
            doc_ends = batch["doc_ends"]
            row_starts = (
                doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
            )
            end_offsets = (
                len(buffer) + (row_starts + doc_ends.flatten().to_numpy()) * ID_BYTES
            )
            buffer += sequences.flatten().to_numpy().astype(ID_DTYPE).tobytes()
            rows, consumed = [], 0
            for doc_id, end_offset in zip(
                batch["doc_ids"].flatten().to_pylist(), end_offsets.tolist()
            ):
                n_tokens = (end_offset - consumed) // ID_BYTES
                rows.append(
                    (doc_id, start, n_tokens, bytes(buffer[consumed:end_offset]))
                )
                start, consumed = start + n_tokens, end_offset
            del buffer[:consumed]
            yield rows


def _take_documents_for_file(
    documents: Iterable[tuple], token_budget: int
) -> Iterator[tuple]:
    for doc_id, ids in documents:
        yield doc_id, ids
        token_budget -= len(ids) // ID_BYTES
        if token_budget <= 0:
            return


def _iter_batches(
    documents: Iterable[tuple], layout: TokenFileLayout, id_type: type
) -> Iterator[pa.RecordBatch]:
    batch_bytes = layout.batch_rows * layout.sequence_length * ID_BYTES
    buffer, doc_ids, doc_ends = bytearray(), [], []
    for doc_id, ids in documents:
        buffer += ids
        while len(buffer) > batch_bytes:
            yield _build_batch(buffer[:batch_bytes], doc_ids, doc_ends, layout, id_type)
            del buffer[:batch_bytes]
            doc_ids, doc_ends = [], []
        doc_ids.append(doc_id)
        doc_ends.append(len(buffer) // ID_BYTES)
    yield _build_batch(buffer, doc_ids, doc_ends, layout, id_type)


def _build_batch(
    ids: bytes, doc_ids: list, doc_ends: list, layout: TokenFileLayout, id_type: type
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    n_tokens = len(ids) // ID_BYTES
    n_rows = -(-n_tokens // seq_len)
    padded = np.full(n_rows * seq_len, layout.pad_id, id_type)
    mask = np.zeros(n_rows * seq_len, bool)
    padded[:n_tokens], mask[:n_tokens] = np.frombuffer(ids, ID_DTYPE), True
    end_rows, last_token_indices = np.divmod(np.array(doc_ends, np.int32) - 1, seq_len)
    offsets = np.searchsorted(end_rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, pa.array(doc_ids, pa.int64())),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, pa.array(last_token_indices + 1)
            ),
        }
    )


def _write_file(batches: Iterator[pa.RecordBatch], data_dir: str) -> tuple:
    first_batch = next(batches)
    boundary_doc_ids, n_tokens, n_sequences = [], 0, 0
    file_name, sink = task_files.create(data_dir, ".arrow")
    with sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            boundary_doc_ids += batch["doc_ids"].flatten().to_pylist()
            del boundary_doc_ids[1:-1]
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += len(batch)
    return file_name, boundary_doc_ids[0], boundary_doc_ids[-1], n_tokens, n_sequences
