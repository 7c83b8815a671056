"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from kentro import storage
from kentro.queries import streams, streams_sql
from kentro.sources.tables import stream_table
from kentro.streaming.job import StreamJob
from kentro.streaming.labelling import label_events
from kentro.streaming.learning import refit_on_drift
from tests.compare import assert_matches_sql
from tests.odd_tables import (
    MODEL_TABLES,
    MONDAY,
    generate_edge_case_tables,
    write_table,
)

TABLES = generate_edge_case_tables()

# Job name -> source table and, optionally, a quarantine table and the SQL predicate for its rows.
JOBS = {
    "stream_label_points": ("point_feed", "quarantine", "x IS NULL OR y IS NULL"),
    "stream_hourly_counts": (
        "point_feed",
        "set_aside",
        "x + 0L + y IS NOT NULL AND coalesce(logged_at > observed_at + INTERVAL 1 DAY, true)",
    ),
    "stream_running_stats": ("point_feed",),
    "stream_drift_alerts": ("point_feed",),
    "stream_kmeans": ("point_feed",),
    "stream_ingest_lines": ("point_lines",),
    "stream_latest_labels": ("point_fixes",),
}


def _write_input_file(
    data_dir: Path, table_name: str, file_index: int, rows: list
) -> None:
    """Write to a hidden path, then rename, as a streaming file source requires atomic writes."""
    staging_path = data_dir / f"{table_name}.parquet" / f"_{file_index}"
    write_table(staging_path, table_name, rows)
    staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))


def _inject_crash_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make a micro-batch fail after writing all its output but before Spark commits it."""
    original_start = StreamJob.start

    def start_with_crash(job, stream_df, batch_handler, **options):
        def process_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("a made-up failure")

        original_start(job, stream_df, process_then_crash, **options)

    patch.setattr(StreamJob, "start", start_with_crash)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batching_restarts_and_crashes(spark, tmp_path, name):
    data_dir, output_dir, (source_table, *quarantine_spec) = (
        tmp_path / "data",
        f"{tmp_path}/out",
        JOBS[name],
    )
    for table_name in MODEL_TABLES:
        write_table(data_dir / f"{table_name}.parquet", table_name, TABLES[table_name])
    job = getattr(streams, name)
    rows = TABLES[source_table]

    _write_input_file(data_dir, source_table, 0, rows[::2])
    job(spark, str(data_dir), output_dir)
    _write_input_file(data_dir, source_table, 1, rows[1::2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        _inject_crash_before_commit(patch)
        job(spark, str(data_dir), output_dir)

    assert_matches_sql(
        job(spark, str(data_dir), output_dir),
        getattr(streams_sql, name.upper()),
        str(data_dir),
    )
    if quarantine_spec:
        expected_df = (
            spark.read.parquet(f"{data_dir}/{source_table}.parquet")
            .filter(quarantine_spec[1])
            .distinct()
        )
        assert (
            spark.read.parquet(f"{output_dir}/{quarantine_spec[0]}").count()
            == expected_df.count()
            > 0
        )


def test_streaming_kmeans_resumes_mid_day(spark, tmp_path):
    data_dir = tmp_path / "data"
    events = sorted(TABLES["point_feed"], key=lambda event: event[-1])
    write_table(
        data_dir / "start_centroids.parquet",
        "start_centroids",
        TABLES["start_centroids"],
    )
    for file_index, rows in enumerate(
        (events[:70], events[:5], events[70:200], events[200:])
    ):
        _write_input_file(data_dir, "point_feed", file_index, rows)
        result_df = streams.stream_kmeans(spark, str(data_dir), f"{tmp_path}/out")
    assert_matches_sql(result_df, streams_sql.STREAM_KMEANS, str(data_dir))


def _make_events_for_day(day: int, *centres: int) -> list[tuple]:
    timestamp = MONDAY + timedelta(days=day)
    xs = [centre + offset for centre in centres for offset in (-1, 0, 1)]
    return [(100 * day + i, 1, x, 0, timestamp, timestamp) for i, x in enumerate(xs)]


def test_batch_cost_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    daily_events = [_make_events_for_day(day, 0) for day in reversed(range(20))]
    accessed_paths = []
    _write_input_file(tmp_path, "point_feed", 0, daily_events[0])
    original_glob = storage.glob
    original_read = DataFrameReader.parquet

    def record_paths(paths):
        accessed_paths.extend(paths)
        return paths

    job = StreamJob(spark, f"{tmp_path}/out", every="50 milliseconds")
    with monkeypatch.context() as patch:
        patch.setattr(storage, "glob", lambda *args: record_paths(original_glob(*args)))
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda self, *paths: original_read(self, *record_paths(paths)),
        )
        read_labels = label_events(
            job, stream_table(spark, str(tmp_path), "point_feed"), [(0, 0, 0)]
        )
        try:
            for i in range(1, 20):
                job.query.processAllAvailable()
                _write_input_file(
                    tmp_path,
                    "point_feed",
                    i,
                    daily_events[i] + daily_events[0] + daily_events[i // 2],
                )
            job.query.processAllAvailable()
        finally:
            job.query.stop()

    assert [p.numInputRows for p in job.query.recentProgress if p.numInputRows] == [
        3
    ] + [9] * 19
    assert accessed_paths == []
    expected_ids = sorted(
        event[0] for day_events in daily_events for event in day_events
    )
    assert sorted(row.event_id for row in read_labels().collect()) == expected_ids


@pytest.mark.parametrize("order", ["last event first", "days reversed"])
def test_drift_is_detected_in_late_arriving_data(spark, tmp_path, order):
    daily_events = [
        _make_events_for_day(day, 0, x)
        for day, x in enumerate([9000, 9000, 8000, 8000, 8000, 8000])
    ]
    events = [event for day_events in daily_events[:5] for event in day_events]
    batches = (
        [events[-1:], events] if order == "last event first" else daily_events[4::-1]
    )
    for file_index, rows in enumerate([*batches, daily_events[5]]):
        _write_input_file(tmp_path, "point_feed", file_index, rows)
        job = StreamJob(spark, f"{tmp_path}/out")
        stream_df = stream_table(spark, str(tmp_path), "point_feed")
        read_labels = refit_on_drift(job, stream_df, [(4, 9000, 0), (7, 0, 0)])
        job.wait()

    rows = sorted(read_labels().collect())
    new_model_event_ids = [row.event_id for row in rows if row.model_version]
    late_post_drift_events = events[18:-1] if order == "last event first" else []
    assert len(rows) == 36 and new_model_event_ids == [
        event[0] for event in late_post_drift_events + daily_events[5]
    ]
    assert (rows[-1].model_version, rows[-1].cluster_id, rows[-1].cx) == (1, 4, 8000)


@pytest.mark.parametrize("pieces", [1, 3])
def test_running_stream_switches_model_on_cluster_drift(spark, tmp_path, pieces):
    daily_centres = [9000, 9000, 8000, 8000, 8000]
    events = [
        event
        for day, x in enumerate(daily_centres)
        for event in _make_events_for_day(day, 0, x)
    ]
    initial_model = [(4, 9000, 0), (7, 0, 0), (9, -50_000, 0)]
    _write_input_file(tmp_path, "point_feed", 0, events[:2])

    job = StreamJob(spark, f"{tmp_path}/out", every="100 milliseconds")
    read_labels = refit_on_drift(
        job, stream_table(spark, str(tmp_path), "point_feed"), initial_model
    )
    try:
        for file_index in range(1, pieces + 1):
            _write_input_file(
                tmp_path,
                "point_feed",
                file_index,
                events[: len(events) * file_index // pieces],
            )
            job.query.processAllAvailable()
    finally:
        job.query.stop()

    rows = sorted(read_labels().collect())
    assert [row.event_id for row in rows] == [event[0] for event in events]
    drifting_labels = [
        (row.model_version, row.cluster_id, row.cx)
        for row in rows
        if row.x in daily_centres
    ]
    assert drifting_labels == [(0, 4, 9000)] * 3 + [(1, 4, 8000)] * 2
    (saved_model,) = spark.read.parquet(
        f"{tmp_path}/out/models", recursiveFileLookup=True
    ).collect()
    assert saved_model.centroids == [(4, 8000, 0), *initial_model[1:]]
    assert saved_model.drift == pytest.approx(3_000_000 / 3_000_004 - 2 * 2 / 6)
