"""Test the models and quarantined rows that built-in jobs write to their output directories."""

import json

import numpy as np
import pytest

from kentro.model import get_centroid_locations
from kentro.plans.model_store import ModelStore
from kentro.queries import assignment, files, fitting
from kentro.sources.layouts import read_centres
from kentro.sources.results import read_model
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables

TABLES = generate_edge_case_tables()


def test_rows_with_null_coordinates_are_quarantined_and_counted(
    spark, odd_dir, tmp_path, caplog
):
    assignment.assign_nearest(spark, odd_dir, str(tmp_path))
    expected_ids = sorted(row[0] for row in TABLES["points"] if None in row[2:4])
    assert (
        sorted(row.point_id for row in spark.read.parquet(str(tmp_path)).collect())
        == expected_ids
    )
    assert f"set aside {len(expected_ids)} rejected rows" in caplog.text


def test_every_line_is_either_parsed_or_quarantined(spark, odd_dir, tmp_path):
    valid_df = files.read_points(spark, odd_dir, str(tmp_path)).select(
        "file_id", "line_no"
    )
    all_lines_df = valid_df.union(
        spark.read.parquet(str(tmp_path)).select("file_id", "line_no")
    )
    assert sorted(all_lines_df.collect()) == sorted(
        row[:2] for row in TABLES["point_lines"]
    )


def test_best_model_is_saved_as_initial_centroids(spark, odd_dir, tmp_path):
    best_fit = (
        fitting.kmeans_best_start(spark, odd_dir, str(tmp_path))
        .filter("is_best")
        .first()
    )
    saved_centroids = get_centroid_locations(read_model(spark, str(tmp_path)))
    points = [row[2:4] for row in TABLES["points"] if None not in row[2:4]]
    assert (len(saved_centroids), brute_force.error(points, saved_centroids)) == (
        best_fit.k,
        pytest.approx(best_fit.sse),
    )


def test_warm_start_persists_both_model_versions(spark, odd_dir, tmp_path):
    rows = sorted(fitting.kmeans_warm_start(spark, odd_dir, str(tmp_path)).collect())
    store = ModelStore(spark, str(tmp_path))
    assert store.latest_version() == 2
    assert [(v, *c) for v in (1, 2) for c in store.read(v)] == [row[:4] for row in rows]
