from collections import Counter

import pytest

import corpus_pipeline
from kentro.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, unpack_token_ids
from tests.llm.test_packing import check_and_get_sequence_sizes

REPEATED_PASSAGE = generate_text(60, seed=20)
DUPLICATE_TEXT_ROWS = [
    (20, f"{generate_text(60, seed=21)} [{REPEATED_PASSAGE}]"),
    (21, f"({REPEATED_PASSAGE}) {generate_text(60, seed=22)}"),
    (22, generate_text(5000, seed=23)),
    (23, generate_text(5000, seed=23) + " more"),
    (24, "spam " * 100),
]


def _run_pipeline(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.sql("SELECT 4L AS doc_id, 1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    _run_pipeline(spark, data_dir, EDGE_CASE_ROWS + DUPLICATE_TEXT_ROWS)
    return [
        read_table(spark, f"{data_dir}/out", name) for name, _ in corpus_pipeline.STAGES
    ]


def test_all_but_last_stage_preserve_schema(stages, odd_docs):
    assert all(stage.dtypes == odd_docs.dtypes for stage in stages[:-1])


def test_each_stage_processes_previous_stage_output(stages, library_ids):
    filtered, deduplicated, stripped, mixed, packed = (
        stage.collect() for stage in stages
    )
    assert {row.doc_id for row in filtered} == {None, -3, 4, 5, 6, 7, 20, 21, 22, 23}
    assert sorted(row.doc_id for row in deduplicated) == [-3, 4, 5, 7, 20, 21, 22]

    texts = {row.doc_id: row.text for row in deduplicated} | {
        21: f"() {generate_text(60, seed=22)}"
    }
    assert {row.doc_id: row.text for row in stripped} == texts
    assert all(row.n_chars == len(row.text) for row in stripped)

    # The long document is the only one in its source, and sampling it twice would miss the
    # target by more than sampling it once.
    assert Counter(mixed) == {row: 1 if row.doc_id == 4 else 2 for row in stripped}
    assert sum(len(brute_force.words(row.text)) for row in mixed) > 70_000

    check_and_get_sequence_sizes(packed, 2048)
    actual = Counter(
        (p.doc_id, *entry)
        for p in packed
        for entry in enumerate(unpack_token_ids(p.ids), p.start)
    )
    ids = {doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()}
    assert actual == Counter(
        (row.doc_id, *entry) for row in mixed for entry in enumerate(ids[row.doc_id])
    )


@pytest.mark.parametrize(
    "stage, doc_ids",
    [
        (corpus_pipeline.cut_repeats, {-3, 1, 2, 3, 4, 5, 7, 8, 2**40}),
        (corpus_pipeline.mix_sources, {-3, 4, 5, 6, 7, 8, 2**40}),
        (corpus_pipeline.pack_sequences, {row[0] for row in EDGE_CASE_ROWS}),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, odd_docs, stage, doc_ids):
    assert {row.doc_id for row in stage(spark, odd_docs, "unused").collect()} == doc_ids


def test_empty_input(spark, tmp_path):
    assert _run_pipeline(spark, tmp_path, []).isEmpty()
