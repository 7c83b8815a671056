"""Test physical plan properties and storage behaviour that matter on a Spark cluster."""

import re
from types import SimpleNamespace

import pytest

from kentro import limits, numbered, storage
from kentro.errors import KentroError
from kentro.operators.fast_silhouette import silhouette_by_centroids, squared_silhouette
from kentro.queries import assignment, files, history, scoring
from kentro.sources.tables import read_table

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(job) -> str:
        job(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        assignment.assign_nearest,
        assignment.centroid_distances,
        scoring.silhouette_by_centroids,
        files.validate_records,
    ],
)
def test_row_wise_jobs_avoid_shuffles_joins_and_python_udfs(plan, job):
    plan_text = plan(job)
    assert not [
        node for node in ("Exchange", "Join", "Python", "Arrow") if node in plan_text
    ]


@pytest.mark.parametrize("job", [assignment.assign_many_centroids])
def test_large_model_assignment_evaluates_udf_once_without_shuffle(plan, job):
    plan_text = plan(job)
    assert plan_text.count(") ArrowEvalPython") == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize("scored", [squared_silhouette, silhouette_by_centroids])
def test_codegen_stays_under_jit_limit_with_max_inline_centroids(
    spark, small_dir, capsys, scored
):
    centroids = numbered([(500 * i, 500 * i) for i in range(limits.INLINE_CENTROIDS)])
    scores_df = scored(read_table(spark, small_dir, "points"), centroids)
    mean_scores_df = scores_df.groupBy("cluster_id").avg("silhouette")
    assert len(mean_scores_df.collect()) == limits.INLINE_CENTROIDS
    mean_scores_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan(assignment.radius_quantiles)
    assert "ReadSchema: struct<x:int,y:int>" in plan_text
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)]" in plan_text


def test_outlier_limit_is_applied_before_shuffle(plan):
    assert "20, Partial" in plan(assignment.cluster_outliers)


def test_line_numbering_of_complete_files_avoids_shuffle(plan):
    plan_text = plan(files.read_points)
    assert ") Exchange" not in plan_text and "Window" not in plan_text


@pytest.mark.parametrize("job", [history.centroid_shift, scoring.distance_histogram])
def test_grouped_distances_avoid_cross_join_and_single_partition(plan, job):
    plan_text = plan(job)
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition")
        if node in plan_text
    ]


@pytest.mark.parametrize(
    "job", [history.centroid_shift, history.has_converged, history.run_summary]
)
def test_comparing_small_saved_models_avoids_joins_and_python_udfs(plan, job):
    plan_text = plan(job)
    assert not [node for node in ("Join", "Python", "Arrow") if node in plan_text]


def test_outputs_use_shared_folder_from_session_config():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_context.setCheckpointDir = lambda path: setattr(mock_context, "chosen", path)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(KentroError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(mock_session)
    mock_session.conf[storage.SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert storage.new_output_path(mock_session, "fit").startswith(
        "hdfs:///shared/fit-"
    )
    assert mock_context.chosen == "hdfs:///shared"
