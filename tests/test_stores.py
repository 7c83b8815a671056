"""Tests for persisted tables under duplicate, out-of-order and failed changes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kentro import storage
from kentro.plans.maintenance import LabelStore, ClusterSumStore
from kentro.plans.point_store import PointStore
from kentro.queries import maintenance, streams
from kentro.sinks import tables
from kentro.sinks.tables import KeyedTable, VersionedTable
from kentro.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.odd_tables import MONDAY

MODEL = [(0, 0, 0), (1, 10, 0)]


@pytest.fixture
def points(table):
    return table(
        [(1, 1, 0), (2, 9, 0), (3, 4, 0), (4, None, 0)], "point_id bigint, x int, y int"
    )


@pytest.fixture
def deliveries(table):
    """Return two change batches. The second has a duplicate, a stale and a follow-up change."""

    def make_change(change_id: int, point_id: int, x: int | None, hour: int) -> tuple:
        return change_id, point_id, x is None, x, 0, MONDAY + timedelta(hours=hour)

    first_batch = [
        make_change(1, 1, 8, 5),
        make_change(2, 2, None, 5),
        make_change(3, 5, 2, 5),
        make_change(4, 99, None, 5),
    ]
    second_batch = [
        first_batch[0],
        make_change(5, 2, 7, 4),
        make_change(6, 5, 12, 5),
        make_change(7, 4, -3, 6),
    ]
    return [
        table(changes, SCHEMAS["point_fixes"])
        for changes in (first_batch, second_batch)
    ]


def _list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_upserts_are_idempotent_and_survive_compaction(spark, table, tmp_path):
    schema = "key int, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    expected = {}
    assert keyed_table.read().isEmpty()
    for version in (0, 1, 2, 3, 3, 10):
        updates = {None: version, version % 3: -version}
        keyed_table.upsert(table(updates.items(), schema), version)
        expected |= updates
        assert_same_rows(keyed_table.read().collect(), list(expected.items()))
    assert dict(keyed_table.read(as_of=1).collect()) == {None: 1, 0: 0, 1: -1}
    assert (tmp_path / "snapshots/version=2").exists()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    keyed_table.upsert(spark.range(2).withColumn("value", F.lit(1)), 0)
    failing_expr = F.when(
        F.col("id") == 1, F.raise_error("a made-up failure")
    ).otherwise(2)
    with pytest.raises(Exception, match="a made-up failure"):
        keyed_table.upsert(spark.range(2).withColumn("value", failing_expr), 1)
    assert (keyed_table.version(), dict(keyed_table.read().collect())) == (
        0,
        {0: 1, 1: 1},
    )


def test_label_merge_handles_duplicate_and_out_of_order_changes(
    spark, points, deliveries, tmp_path
):
    store = LabelStore(spark, f"{tmp_path}/store")
    store.create(points, MODEL)
    for changes_df in deliveries:
        store.merge(changes_df)
    paths_before_replay = _list_paths(tmp_path)
    store.merge(deliveries[0])
    assert _list_paths(tmp_path) == paths_before_replay
    expected = [(1, 8, 0, 1, 1), (3, 4, 0, 0, None), (4, -3, 0, 0, 7), (5, 12, 0, 1, 6)]
    assert sorted(store.labels().collect()) == expected


def test_rollout_saves_model_and_changed_labels(spark, points, tmp_path):
    store = LabelStore(spark, f"{tmp_path}/store")
    new_model = [(0, 0, 0), (1, 6, 0)]
    store.create(points, MODEL)
    assert store.roll_out(new_model).collect() == [(3, 0, 1)]
    assert store.model() == new_model
    assert dict(store.labels().select("point_id", "cluster_id").collect()) == {
        1: 0,
        2: 1,
        3: 1,
    }


def test_sums_apply_changes_exactly_once_after_crash(
    spark, points, deliveries, tmp_path
):
    store = ClusterSumStore(spark, f"{tmp_path}/store")
    original_write = VersionedTable.write
    store.create(points, MODEL)

    def fail_on_sums_write(table, df, version):
        if table.folder.endswith("/sums"):
            raise OSError("a made-up failure")
        original_write(table, df, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "write", fail_on_sums_write)
        store.apply(points, deliveries[1])
    for changes_df in deliveries:
        store.apply(points, changes_df)
    paths_before_replay = _list_paths(tmp_path)
    store.apply(points, deliveries[1])
    assert _list_paths(tmp_path) == paths_before_replay
    assert sorted(store.sums().select("ord", "n", "sum_x").collect()) == [
        (0, 2, 1),
        (1, 2, 20),
    ]


def test_rejected_file_can_be_reloaded_after_correction(spark, table, tmp_path):
    store = PointStore(spark, str(tmp_path))
    schema = SCHEMAS["centroid_lines"]
    lines = [("a", 0, "1,2"), ("a", 1, "1,2"), ("b", 0, "3,4"), ("b", 1, "3;4")]
    for _ in range(2):
        load_report_df = store.load(table(lines, schema))
        assert sorted(load_report_df.collect()) == [
            ("a", 2, 0, None, True),
            ("b", 2, 1, 1, False),
        ]
        assert sorted(store.points().collect()) == [("a", 0, 1, 2), ("a", 1, 1, 2)]
        rejected_rows = sorted(store.refused().collect())
        assert rejected_rows == [("b", 0, "3,4", None), ("b", 1, "3;4", "field_count")]
    store.load(table([*lines[:3], ("b", 1, "5,6")], schema))
    assert dict(store.points().groupBy("file_name").count().collect()) == {
        "a": 2,
        "b": 2,
    }


@pytest.mark.parametrize(
    "job", [streams.stream_label_points, maintenance.upsert_labels]
)
def test_stores_do_not_require_spark_success_marker(spark, odd_dir, job):
    no_marker_spark = spark.newSession()
    no_marker_spark.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    assert (
        sorted(job(no_marker_spark, odd_dir).collect())
        == sorted(job(spark, odd_dir).collect())
        != []
    )


def test_recent_versions_are_found_without_directory_listing(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_RECENT_VERSIONS", 4)
    listed_paths, original_glob = [], storage.glob
    monkeypatch.setattr(
        storage,
        "glob",
        lambda *args: listed_paths.extend(original_glob(*args)) or original_glob(*args),
    )
    counts_table = KeyedTable(
        spark, str(tmp_path), "key int, n bigint", ["key"], max_changes=2
    )
    for version in range(0, 24, 2):
        counts_table.accumulate(table([(1, 1)], "key int, n bigint"), version)
    assert counts_table.read().collect() == [(1, 12)] and listed_paths == []
    assert counts_table.read(as_of=3).collect() == [(1, 2)]
