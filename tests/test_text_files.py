"""Tests for reading and writing text files on disk. All malformed lines are synthetic."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from kentro.errors import MalformedInputError, OutputExistsError
from kentro.model import numbered
from kentro.operators.assign import CENTROID_SCHEMA, assign_nearest
from kentro.operators.members import explode_members, group_members
from kentro.operators.vectors import Centres
from kentro.plans.scoring import score_cluster_files, score_table
from kentro.queries import files, files_sql
from kentro.sinks import text
from kentro.sources import layouts
from kentro.sources.lines import with_global_line_index, read_lines
from kentro.sources.results import read_history, read_model
from tests.compare import assert_matches_sql
from tests.odd_tables import POINT_LINES, write_data_dir

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

LINES_BY_REJECT_REASON = {
    "points": {
        None: ["1,2", "+1,-2", "007,3", "1,2,z", "1,2\r", "-2147483648,2147483647"],
        "field_count": ["", "1", "1,", "1,,", "1;2"],
        "not_integer": [
            "1, 2",
            "x,y",
            "1.5,2",
            ",2",
            "1,,3",
            "\ufeff1,2",
            "1,2\r\r",
            "1,2\n",
        ],
        "out_of_range": ["2147483648,0", "0,-2147483649"],
    },
    "clusters": {
        None: ["h|1,2|3,4|", "nopipe", "", "h|1,2,,\r", "x,y|00000000001,2"],
        "field_count": ["h|1,2,3", "h|1", "h||1,2", "h|x,y|1"],
        "not_integer": ["h|1.5,2", "h|,2", "h|2147483648,0| 1,2"],
        "out_of_range": ["h|1,2|2147483648,0"],
    },
    "centres": {
        None: ["0,1", "-3,1e-3,+2.5E+2\r"],
        "field_count": ["", "0"],
        "not_integer": ["id,f1", "1.0,2"],
        "not_number": ["0,NaN", "0,1,", "0, 1", "0,1d", "0,0x1p3"],
        "out_of_range": ["2147483648,1", "0,1e999"],
    },
}


def _read_output_text(output_dir: Path) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


@pytest.mark.parametrize("layout", LINES_BY_REJECT_REASON)
def test_validation_assigns_expected_reject_reasons(table, layout):
    expected = {
        line: reason
        for reason, lines in LINES_BY_REJECT_REASON[layout].items()
        for line in lines
    }
    validated_df = layouts.validate_records(table(zip(expected), "line string"), layout)
    assert dict(validated_df.select("line", "reason").collect()) == expected


def test_random_line_validation_matches_reference_sql(spark, tmp_path):
    rng = Random(11)
    tokens = [
        "1",
        "-7",
        "+",
        ",",
        ",",
        "|",
        "|3,4",
        "1,2",
        "2147483647",
        "0",
        " ",
        "\r",
        "x",
        ".",
    ]
    lines = [
        (1, n, "".join(rng.choices(tokens, k=rng.randrange(7)))) for n in range(20_000)
    ]
    data_dir = write_data_dir(tmp_path, {"point_lines": lines, "cluster_lines": lines})
    assert_matches_sql(
        files.validate_records(spark, data_dir), files_sql.VALIDATE_RECORDS, data_dir
    )
    assert_matches_sql(
        files.read_points(spark, data_dir), files_sql.READ_POINTS, data_dir
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, lower_limits):
    (tmp_path / "a.csv").write_text(
        "".join(f"{i},0\r\n" for i in range(20_000)), newline=""
    )
    (tmp_path / "b c.csv").write_text("\ufeff20000,0\n\n20002,0")
    whole_file_df = read_lines(spark, str(tmp_path))
    lower_limits(WHOLE_FILE_BYTES=1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    points_df, rejected_df = layouts.read_points(with_global_line_index(lines_df))
    assert lines_df.rdd.getNumPartitions() > 5
    assert points_df.filter("point_id = x AND line_no = x % 20000").count() == 20_001
    reasons = sorted(rejected_df.select("line_no", "reason").collect())
    assert reasons == [(0, "not_integer"), (1, "field_count")]
    assert sorted(whole_file_df.collect()) == sorted(lines_df.collect())


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_lines_read_from_files_match_table_lines(
    spark, tmp_path, lower_limits, whole_file_bytes
):
    lower_limits(WHOLE_FILE_BYTES=whole_file_bytes)
    expected = []
    for i, line in enumerate(POINT_LINES):
        for file_name, line_ending in ((f"{i}-open", ""), (f"{i}-ended", "\n")):
            (tmp_path / file_name).write_bytes(f"{line}\n5,6{line_ending}".encode())
            expected += [(file_name, 0, line), (file_name, 1, "5,6")]
    lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in lines) == sorted(
        expected
    )


def test_strict_mode_reports_first_malformed_line(table):
    parsed = layouts.read_points(
        table([(1, 0, "1,2"), (1, 5, "oops"), (1, 3, "x,y")], LINES_SCHEMA)
    )
    with pytest.raises(MalformedInputError, match="file 1, line 3: not_integer"):
        parsed.strictly()


@pytest.mark.parametrize(
    ("read", "good", "bad", "reason"),
    [
        (layouts.read_centroids, "1,2", "", "field_count"),
        (layouts.read_cluster_lists, "h|1,2", "h|1,x", "not_integer"),
        (layouts.read_vector_centroids, "0,0.5", "1,0.5,0.5", "mixed_width"),
    ],
)
def test_malformed_line_rejects_only_its_own_file(table, read, good, bad, reason):
    valid_df, rejected_df = read(
        table([(1, 0, good), (2, 0, good), (2, 2, bad), (2, 1, bad)], LINES_SCHEMA)
    )
    assert [row.file_id for row in valid_df.collect()] == [1]
    assert rejected_df.collect() == [(2, 1, reason, bad)]


def test_centroids_round_trip_in_order_and_overwrite_previous_model(
    spark, table, tmp_path
):
    model_dir = str(tmp_path / "model")
    centroids = ((10, 0), (-3, 4), (10, 0))
    text.write_model(spark, ((1, 1),) * 5, model_dir)
    text.write_centroids(table(numbered(centroids)[::-1], CENTROID_SCHEMA), model_dir)
    assert _read_output_text(tmp_path / "model") == "10,0\n-3,4\n10,0\n"
    text.write_model(spark, centroids[:2], model_dir)
    assert read_model(spark, model_dir) == numbered(centroids[:2])


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(OutputExistsError):
        text.write_model(spark, ((1, 1),), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_history_overwrites_only_written_iteration_partitions(spark, table, tmp_path):
    schema = f"iteration bigint, {CENTROID_SCHEMA}"
    text.write_history(
        table([(1, 0, 1, 1), (1, 1, 2, 2), (2, 0, 3, 3)], schema), str(tmp_path)
    )
    text.write_history(table([(1, 0, 9, 9)], schema), str(tmp_path))
    assert sorted(read_history(spark, str(tmp_path)).collect()) == [
        (1, 0, 9, 9),
        (2, 0, 3, 3),
    ]
    assert read_model(spark, f"{tmp_path}/iteration=2") == [(0, 3, 3)]


def test_centres_round_trip_without_precision_loss(spark, tmp_path):
    centres = Centres([-1, 4], np.array([[0.1 + 0.2, 1e-300], [-2e22, 1 / 3]]))
    text.write_centres(spark, centres, f"{tmp_path}/centres")
    loaded = layouts.read_centres(read_lines(spark, f"{tmp_path}/centres"), width=2)
    assert (loaded.ids, loaded.values.tolist()) == (
        centres.ids,
        centres.values.tolist(),
    )


def test_assignments_are_sorted_lexicographically_across_part_files(
    table, tmp_path, many_partitions
):
    raw_lines = [f'{x},0,"é"\t {i} ' for i, x in enumerate([3] * 40 + [10, -5] * 5)]
    points_df = layouts.read_points(
        table([(1, *line) for line in enumerate(raw_lines)], LINES_SCHEMA)
    ).rows
    assigned_df = assign_nearest(points_df, numbered(((3, 0), (10, 0), (-5, 0))))
    text.write_assignments(assigned_df, str(tmp_path), ["line_no"])
    expected = [
        f"{x},0\t{raw}\n"
        for x in (-5, 10, 3)
        for raw in raw_lines
        if raw.startswith(f"{x},")
    ]
    assert _read_output_text(tmp_path) == "".join(expected)
    assert len(list(tmp_path.glob("part-*"))) > 3


def test_grouped_members_round_trip(spark, table, tmp_path):
    rows = [(1, 0, 3, 1), (1, 0, -2, 5), (1, 0, 3, 1), (1, 1, 9, 9)]
    members_df = table(
        rows, "clustering_id bigint, cluster_id bigint, x bigint, y bigint"
    )
    lines_df = group_members(members_df).selectExpr(
        "clustering_id file_id", "cluster_id line_no", "line"
    )
    round_trip_df = explode_members(layouts.read_cluster_lists(lines_df).rows)
    assert sorted(
        round_trip_df.select("file_id", "cluster_id", "x", "y").collect()
    ) == sorted(rows)


def test_scores_are_indexed_by_source_file_and_rejected_files_are_reported(
    spark, table, tmp_path
):
    lines = [(1, 0, "a|0,0|4,0"), (2, 0, "a|7,7"), (1, 2, "b|8,0"), (3, 0, "a|1")]
    score_cluster_files(table(lines, LINES_SCHEMA).repartition(2), f"{tmp_path}/out")
    scores_by_file = {1: [], 2: []}
    for file_id, partition_id, offset, count in spark.read.parquet(
        f"{tmp_path}/out/index"
    ).collect():
        (path,) = (tmp_path / "out" / "scores").glob(f"part-{partition_id:05}-*")
        scores_by_file[file_id] += path.read_text().splitlines()[
            offset : offset + count
        ]
    assert sorted(scores_by_file[1]) == ["0,0\t0,0.75", "4,0\t0,0.5", "8,0\t2,1.0"]
    assert scores_by_file[2] == ["7,7\t0,1.0"]
    assert spark.read.parquet(f"{tmp_path}/out/refused").collect() == [
        (3, 0, "field_count", "a|1")
    ]


def test_scoring_does_not_overwrite_existing_output(table, tmp_path):
    (tmp_path / "part-00000").write_text("earlier")
    members_df = table(
        [(1, 0, 0, 0)], "clustering_id int, cluster_id int, x int, y int"
    )
    with pytest.raises(OutputExistsError):
        score_table(members_df, str(tmp_path))
    with pytest.raises(OutputExistsError):
        score_cluster_files(table([(1, 0, "a|0,0")], LINES_SCHEMA), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]
