import zlib

import pyarrow as pa
import pytest

from kentro.errors import OutputExistsError
from kentro.llm import queries
from kentro.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    write_token_files,
)
from kentro.llm.tokens import ids_to_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_texts,
    unpack_token_ids,
)

LAYOUT = TokenFileLayout(sequence_length=8, batch_rows=3, file_tokens=150, pad_id=9)
ROWS = EDGE_CASE_ROWS + [(100 + i, generate_text(i % 9, seed=i)) for i in range(150)]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer_file):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    manifest = write_token_files(
        documents(spark, ROWS), str(output_dir), tokenizer_file, 2, LAYOUT
    )
    return output_dir, manifest.orderBy("start").collect()


@pytest.fixture(scope="module")
def encoded(library_ids):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    return [(row[0], [*library_ids(row[1]), 2]) for row in sorted_rows]


def test_edge_case_rows_round_trip_in_order(spark, written, encoded):
    stored = read_documents(spark, str(written[0])).orderBy("start").collect()
    start = 0
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored] == encoded
    for row in stored:
        assert row.start == start
        start += row.n_tokens


def test_sequences_support_zero_copy_random_access(written, encoded):
    output_dir, manifest = written
    tokens = []
    for entry in manifest:
        with TokenFile(f"{output_dir}/data/{entry.file}") as file:
            assert (len(file), len(tokens)) == (entry.n_sequences, entry.start)
            allocated_before = pa.total_allocated_bytes()
            sequences = [file[position] for position in reversed(range(len(file)))][
                ::-1
            ]
            assert pa.total_allocated_bytes() <= allocated_before
            for ids, mask in sequences:
                assert len(ids) == len(mask) == 8 and not ids.flags.owndata
                assert ids[mask.true_count :].tolist() == [9] * mask.false_count
                tokens += ids[mask.to_pylist()].tolist()
    assert tokens == [token for _, ids in encoded for token in ids]


def test_file_contains_arrow_ipc_stream_of_fixed_size_lists(written):
    output_dir, manifest = written
    bytes_after_magic = (output_dir / "data" / manifest[0].file).read_bytes()[8:]
    table = pa.ipc.open_stream(bytes_after_magic).read_all()
    assert table.schema.types[:2] == [pa.list_(pa.uint16(), 8), pa.list_(pa.bool_(), 8)]
    assert len(table) == manifest[0].n_sequences


def test_ignores_file_from_failed_task_attempt(spark, written):
    # Simulate a partial file left behind by a lost task.
    (written[0] / "data" / "part-00000-lost.arrow").write_bytes(b"ARROW1")
    assert read_documents(spark, str(written[0])).count() == len(ROWS)


def test_refuses_to_overwrite_existing_output(written, odd_docs, tokenizer_file):
    with pytest.raises(OutputExistsError):
        write_token_files(odd_docs, str(written[0]), tokenizer_file, 2)


def test_large_token_ids_use_32_bits(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, [(1, None)]), f"{tmp_path}/out", tokenizer_file, 70_000
    )
    assert unpack_token_ids(read_documents(spark, f"{tmp_path}/out").first().ids) == [
        70_000
    ]


def test_empty_input(spark, no_docs, tmp_path, tokenizer_file):
    assert write_token_files(no_docs, f"{tmp_path}/out", tokenizer_file, 2).isEmpty()
    assert read_documents(spark, f"{tmp_path}/out").isEmpty()


def test_job_stores_token_ids_for_every_document(spark, small_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(small_dir).items()):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, small_dir).collect()))
        == expected
    )
