"""Tests that size limits affect only plan selection and that plans avoid redundant scans and jobs."""

import importlib
import json
import uuid

import pytest

from kentro import model, numbered
from kentro.catalog import discover_builtin_jobs
from kentro.errors import ConvergenceError
from kentro.operators.assign import CENTROID_SCHEMA
from kentro.operators.bisecting import bisect
from kentro.operators.convergence import summarise_runs
from kentro.operators.fast_silhouette import squared_silhouette
from kentro.operators.kmeans import build_history_table, build_model_table
from kentro.plans.labelling import label_files
from kentro.plans.programs import RunConfig, run_on_lines, run_program
from kentro.queries import files, files_sql, fitting, fitting_sql, scoring
from kentro.sources.results import read_history
from kentro.sources.tables import read_file_lines, read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import HIGHEST, LOWEST


def _with_read_counter(df):
    """Return an instrumented DataFrame and a function that reports how many times it was scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.mark.parametrize(
    ("job", "bounds"),
    [
        (scoring.silhouette_approx, {"MODEL_CENTROIDS": 12}),
        (fitting.start_from_data, {"MODEL_CENTROIDS": 12}),
    ],
)
def test_approximate_results_are_unchanged_by_lower_limit(
    spark, odd_dir, lower_limits, job, bounds
):
    expected = job(spark, odd_dir).collect()
    lower_limits(**bounds)
    assert_same_rows(job(spark, odd_dir).collect(), expected)


def test_cluster_stays_on_one_line_with_lower_member_limit(
    spark, odd_dir, lower_limits
):
    lower_limits(LINE_MEMBERS=2)
    assert_matches_sql(
        files.group_members(spark, odd_dir), files_sql.GROUP_MEMBERS, odd_dir
    )


def test_bisect_raises_when_not_converged(table, monkeypatch):
    monkeypatch.setattr(model, "_ENDLESS_STEPS", 1)
    with pytest.raises(ConvergenceError):
        bisect(table([(x**3, 0) for x in range(50)], "x int, y int"), 2)


@pytest.mark.parametrize("inline_centroids", [16, 0])
@pytest.mark.parametrize("height", [0, 10**8, HIGHEST - 3, LOWEST])
def test_squared_silhouette_is_exact_far_from_centroids(
    table, lower_limits, height, inline_centroids
):
    lower_limits(INLINE_CENTROIDS=inline_centroids)
    points = [
        (x, height + y) for x, y in ((-7, 0), (-6, 3), (-5, 1), (5, 0), (6, 1), (7, 2))
    ]
    scored_df = squared_silhouette(
        table(points, "x int, y int"), [(0, -10, 0), (1, 10, 0)]
    )
    intra_cluster_sums = (15, 15, 10, 10, 4, 10)
    inter_cluster_sums = (514, 448, 367, 375, 439, 515)
    expected = [
        1 - (a / 2) / (b / 3) for a, b in zip(intra_cluster_sums, inter_cluster_sums)
    ]
    actual = [row.silhouette for row in sorted(scored_df.collect())]
    assert actual == pytest.approx(expected, abs=1e-12)


def test_large_groups_run_one_spark_job_per_iteration(spark, large_dir, lower_limits):
    expected = fitting.kmeans_per_dataset(spark, large_dir).collect()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    lower_limits(GROUP_FIT_POINTS=20_000)
    sc.setJobGroup(job_group, "counted")
    try:
        actual = fitting.kmeans_per_dataset(spark, large_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(actual, expected)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 50


def test_many_large_groups_use_distributed_centroids(spark, odd_dir, lower_limits):
    lower_limits(GROUP_FIT_POINTS=10, MODEL_CENTROIDS=5)
    result_df = fitting.kmeans_per_dataset(spark, odd_dir)
    assert_matches_sql(result_df, fitting_sql.KMEANS_PER_DATASET, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_label_points",
        "stream_ingest_lines",
        "stream_latest_labels",
        "stream_running_stats",
        "upsert_labels",
        "refresh_stats",
    ],
)
def test_streaming_and_incremental_jobs_use_join_for_large_models(
    spark, odd_dir, lower_limits, name
):
    lower_limits(MODEL_CENTROIDS=2)
    job = discover_builtin_jobs()[name]
    sql = getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper())
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_labelling_scans_input_lines_once(spark, small_dir, tmp_path):
    lines_df, get_scan_count = _with_read_counter(
        read_table(spark, small_dir, "point_lines")
    )
    centroid_lines = read_file_lines(spark, small_dir, "centroid_lines", "k5.csv")
    run_on_lines(
        RunConfig("label", f"{tmp_path}/fit", max_steps=4), lines_df, centroid_lines
    ).labels().collect()
    assert get_scan_count() == 1
    label_files(lines_df, centroid_lines, f"{tmp_path}/given")
    assert get_scan_count() == 2


def test_small_model_history_is_scanned_twice(spark, small_dir):
    history_df, get_scan_count = _with_read_counter(
        read_table(spark, small_dir, "centroid_history")
    )
    summarise_runs(history_df).collect()
    assert get_scan_count() == 2


def test_program_output_matches_for_in_memory_and_join_strategies(
    spark, table, tmp_path, lower_limits
):
    points_df = table([(x * x % 97, x) for x in range(60)], "x int, y int")
    initial_centroids_df = table(
        numbered([(3, 0), (10, 0), (10, 0), (20, 5)]), CENTROID_SCHEMA
    )

    def run_and_collect_outputs(name: str, **options) -> list:
        config = RunConfig("label", f"{tmp_path}/{name}", **options)
        fit = run_program(config, points_df, initial_centroids_df).fit
        output_dfs = (
            build_model_table(spark, fit),
            build_history_table(spark, fit),
            read_history(spark, config.steps_folder),
            spark.read.parquet(f"{config.output}/labels"),
            spark.read.text(f"{config.output}/centroids"),
        )
        return [(df.dtypes, sorted(df.collect())) for df in output_dfs]

    expected = run_and_collect_outputs("memory", max_steps=3)
    lower_limits(MODEL_CENTROIDS=2)
    run_program(
        RunConfig("fixed", f"{tmp_path}/joins", max_steps=2),
        points_df,
        initial_centroids_df,
    )
    # Simulate corruption by adding an extra line to the second iteration's checkpoint.
    (tmp_path / "joins/steps/iteration=2/part-99999").write_text("1,1\n")
    assert run_and_collect_outputs("joins", max_steps=3, resume=True) == expected
    manifest_paths = sorted((tmp_path / "joins/steps").glob("*/_step.json"))
    assert [json.loads(path.read_text())["attempt"] for path in manifest_paths] == [
        1,
        2,
        2,
    ]
