"""End-to-end program tests, mostly run through the CLI. Malformed input lines are synthetic."""

import json
from pathlib import Path
from random import Random

import pytest

from kentro.cli import main
from kentro.errors import OutputExistsError
from kentro.model import StopRule, numbered
from kentro.operators.kmeans import fit_kmeans
from kentro.plans.programs import RunConfig, run_program
from kentro.sinks.step_log import COMMIT_MARKER, StepLog
from kentro.sources.results import read_history


@pytest.fixture
def kentro(spark, tmp_path, capsys):
    """Provide a CLI runner that writes the input files and returns the exit code and report."""

    def run_cli(*args: str, **files: str) -> tuple[int, dict | None]:
        for name, content in files.items():
            (tmp_path / name).write_text(content, newline="")
            args += (f"--{name}", str(tmp_path / name))
        exit_code = main(args)
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_cli


def _read_output_lines(directory: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


def _get_modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_program_writes_steps_labels_quarantine_and_report(spark, kentro, tmp_path):
    output_dir = tmp_path / "out"
    files = {"points": "x,y\r\n0,0\r\n6,0,kept\r\n9,0\r\n", "start": "3,0\r\n10,0\r\n"}
    exit_code, report = kentro("label", "--output", str(output_dir), **files)

    assert (exit_code, report["converged"], report["iterations"], report["k"]) == (
        0,
        True,
        3,
        2,
    )
    assert report["seconds"] > 0
    assert json.loads((output_dir / "report.json").read_text()) == report
    assert _read_output_lines(output_dir / "steps/iteration=1") == ["9,0", "3,0"]
    assert _read_output_lines(output_dir / "centroids") == ["0,0", "7,0"]
    assert _read_output_lines(output_dir / "labels") == [
        "0,0\t0,0",
        "7,0\t6,0,kept",
        "7,0\t9,0",
    ]
    ((source_file, *rejection_details),) = spark.read.parquet(
        f"{output_dir}/quarantine/points"
    ).collect()
    assert source_file.endswith("/points") and rejection_details == [
        0,
        "not_integer",
        "x,y",
    ]

    exit_code, report = kentro(
        "label", "--output", str(output_dir), "--max-steps", "1", **files
    )
    assert (exit_code, report["converged"]) == (0, False)
    assert _read_output_lines(output_dir / "labels") == [
        "3,0\t0,0",
        "9,0\t6,0,kept",
        "9,0\t9,0",
    ]


def test_step_command_checks_convergence_against_initial_centroids(kentro, tmp_path):
    _, report = kentro(
        "step", "--output", f"{tmp_path}/out", points="0,0\n2,0\n", start="1,0\n"
    )
    assert (report["converged"], report["iterations"]) == (True, 1)


def test_label_command_accepts_parquet_input(spark, table, kentro, tmp_path):
    table([(0, 0, "a"), (2, 0, "b")], "x int, y int, name string").write.parquet(
        f"{tmp_path}/in"
    )
    path_args = ("--points", f"{tmp_path}/in", "--output", f"{tmp_path}/out")
    kentro("label", "--parquet", *path_args, start="5,5")
    labels_df = spark.read.parquet(f"{tmp_path}/out/labels").select("name", "cx", "cy")
    assert sorted(labels_df.collect()) == [("a", 1, 0), ("b", 1, 0)]


@pytest.mark.parametrize(
    ("options", "files"),
    [
        (["--strict"], {"points": "1,2\n1, 2\n", "start": "0,0\n"}),
        (["--strict"], {"points": "1,2\n", "start": "0,0\n\n"}),
        ([], {"points": "1,2\n", "start": "cx,cy\n"}),
        (["--points", "/no/such/folder"], {"start": "0,0\n"}),
    ],
    ids=["bad point", "bad centroid", "no centroid", "no input"],
)
def test_input_errors_return_nonzero_exit_code(kentro, tmp_path, options, files):
    assert kentro("converge", "--output", f"{tmp_path}/out", *options, **files) == (
        1,
        None,
    )
    assert not (tmp_path / "out" / "steps").exists()


@pytest.mark.parametrize(
    "arguments",
    [["sideways"], ["fixed", "--max-steps", "0"], ["fixed", "--threshold", "-1"]],
)
def test_invalid_arguments_are_rejected_before_execution(kentro, tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        kentro(*arguments, "--output", f"{tmp_path}/out", points="1,2\n", start="0,0\n")
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


def test_points_path_inside_output_directory_is_rejected(table, kentro, tmp_path):
    table([(0, 0)], "x int, y int").write.parquet(f"{tmp_path}/out/labels")
    mtimes_before = _get_modification_times(tmp_path / "out")
    path_args = ("--points", f"{tmp_path}/out/labels", "--output", f"{tmp_path}/out/")
    with pytest.raises(SystemExit):
        kentro("label", "--parquet", *path_args, start="5,5")
    assert _get_modification_times(tmp_path / "out") == mtimes_before


def test_run_can_initialise_from_step_it_overwrites(kentro, tmp_path):
    output_args = ("--output", f"{tmp_path}/out")
    points = "0,0\n6,0\n9,0\n"
    kentro("step", *output_args, points=points, start="3,0\n10,0\n")
    kentro(
        "step",
        *output_args,
        "--start",
        f"{tmp_path}/out/steps/iteration=1",
        points=points,
    )
    assert _read_output_lines(tmp_path / "out/steps/iteration=1") == ["0,0", "7,0"]


def test_no_steps_are_saved_when_quarantine_write_fails(kentro, tmp_path):
    (tmp_path / "out/quarantine/points/notes").mkdir(parents=True)
    result = kentro(
        "fixed", "--output", f"{tmp_path}/out", points="x,y\n1,2\n", start="0,0\n"
    )
    assert result == (1, None)
    assert not (tmp_path / "out/steps").exists()


def test_assign_command_labels_text_input_with_saved_model(kentro, tmp_path):
    files = {"points": "9,0,kept\nx,y\n0,0\n", "model": "3,0\n10,0\n"}
    assert kentro("assign", "--strict", "--output", f"{tmp_path}/out", **files) == (
        1,
        None,
    )
    assert not (tmp_path / "out").exists()
    _, report = kentro("assign", "--output", f"{tmp_path}/out", **files)
    assert _read_output_lines(Path(report["labels"])) == ["10,0\t9,0,kept", "3,0\t0,0"]


def test_assign_command_labels_parquet_input_with_saved_model(
    spark, table, kentro, tmp_path
):
    table([(9, 0), (None, 1)], "x int, y int").write.parquet(f"{tmp_path}/in")
    path_args = ("--points", f"{tmp_path}/in", "--output", f"{tmp_path}/out")
    _, report = kentro("assign", "--parquet", *path_args, model="3,0\n10,0\n")
    assert spark.read.parquet(report["labels"]).collect() == [(9, 0, 1, 10, 0)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/points").collect() == [
        (None, 1)
    ]


def test_vectors_command_fits_from_centre_file_and_writes_labels(
    spark, table, kentro, tmp_path
):
    rows = [
        (1, [0.0, 0.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (3, [9.0, 9.0, 9.0]),
        (4, [1.0]),
        (5, None),
    ]
    table(rows, "id int, features array<double>").write.parquet(f"{tmp_path}/in")
    path_args = ("--points", f"{tmp_path}/in", "--output", f"{tmp_path}/out")
    assert kentro("vectors", *path_args, start="4,0,0,1\n7,8,8\n") == (1, None)

    result = kentro("vectors", *path_args, start="4,0,0,1\n7,8,8,8\n")
    assert result == (0, {"converged": True, "iterations": 2, "k": 2})
    assert _read_output_lines(tmp_path / "out/centres") == [
        "4,0.5,0.0,0.0",
        "7,9.0,9.0,9.0",
    ]
    labels = sorted(
        spark.read.parquet(f"{tmp_path}/out/labels").drop("features").collect()
    )
    assert labels == [
        (1, 4, 0.5),
        (2, 4, 0.5),
        (3, 7, 0.0),
        (4, None, None),
        (5, None, None),
    ]


def test_builtin_job_runs_by_name_and_does_not_overwrite_output(
    spark, kentro, small_dir, tmp_path
):
    command = ("job", "kmeans_step", "--data", small_dir, "--output", f"{tmp_path}/out")
    exit_code, report = kentro(*command)
    centroids = sorted(spark.read.parquet(f"{tmp_path}/out/result").collect())
    assert (exit_code, report) == (0, {"job": "kmeans_step", "rows": len(centroids)})
    assert (
        _read_output_lines(tmp_path / "out/files/centroids")
        == [f"{c.cx},{c.cy}" for c in centroids]
        != []
    )
    assert kentro(*command) == (1, None)


def test_converged_command_compares_two_centroid_files(kentro):
    result = kentro("converged", "--threshold", "5", previous="0,0\n", current="3,4\n")
    assert result == (0, {"max_shift": 5.0, "converged": True})


def test_silhouette_command_scores_cluster_files(kentro, tmp_path):
    result = kentro(
        "silhouette", "--output", f"{tmp_path}/out", clusters="a|0,0|4,0\nb|8,0\n"
    )
    assert result == (0, {"members": 3, "mean_silhouette": 0.75})


class TestResuming:
    STEPS = 6
    START = numbered(((0, 0), (1, 0), (0, 1), (1, 1)))

    @pytest.fixture
    def points(self, table):
        rng = Random(5)
        rows = [(rng.randrange(999), rng.randrange(999)) for _ in range(300)]
        return table(rows, "x int, y int")

    @pytest.fixture
    def run(self, tmp_path):
        return RunConfig("fixed", str(tmp_path), self.STEPS, resume=True)

    def attempts(self, spark, run_config) -> list[int]:
        step_log = StepLog(spark, run_config.steps_folder)
        return [
            step_log.receipt(iteration)["attempt"]
            for iteration in range(1, self.STEPS + 1)
        ]

    @pytest.mark.parametrize(
        "torn", [{"part-00000": "12,"}, {"part-00000": "1,2\n", COMMIT_MARKER: '{"or'}]
    )
    def test_resumed_run_matches_uninterrupted_run(
        self, spark, points, run, tmp_path, torn
    ):
        run_program(RunConfig("fixed", run.output, max_steps=3), points, self.START)
        committed_mtimes = _get_modification_times(tmp_path / "steps")
        (tmp_path / "steps/iteration=4").mkdir()
        for name, content in torn.items():
            (tmp_path / "steps/iteration=4" / name).write_text(content)

        fit = run_program(run, points, self.START).fit
        assert (
            fit.steps
            == fit_kmeans(points, self.START, StopRule.exactly(self.STEPS)).steps
        )
        assert self.attempts(spark, run) == [1, 1, 1, 2, 2, 2]
        assert (
            committed_mtimes.items()
            <= _get_modification_times(tmp_path / "steps").items()
        )
        assert sorted(read_history(spark, run.steps_folder).collect()) == [
            (iteration, *centroid)
            for iteration, step in enumerate(fit.steps, 1)
            for centroid in numbered(step.centroids)
        ]

    @pytest.mark.parametrize("blocked", [2, STEPS])
    def test_step_write_failure_aborts_run(self, points, run, tmp_path, blocked):
        (tmp_path / f"steps/iteration={blocked}/notes").mkdir(parents=True)
        with pytest.raises(OutputExistsError):
            run_program(run, points, self.START)
        assert len(list((tmp_path / "steps").iterdir())) == blocked
        assert not (tmp_path / "centroids").exists()

    def test_resuming_completed_run_is_idempotent(self, points, run, tmp_path):
        first_result = run_program(run, points, self.START)
        mtimes_before = _get_modification_times(tmp_path)
        assert run_program(run, points, self.START).fit == first_result.fit
        assert _get_modification_times(tmp_path) == mtimes_before

    def test_saved_steps_are_not_reused_when_input_changes(self, spark, points, run):
        run_program(
            RunConfig("fixed", run.output, max_steps=3), points.limit(200), self.START
        )
        fit = run_program(run, points, self.START).fit
        assert (
            fit.steps
            == fit_kmeans(points, self.START, StopRule.exactly(self.STEPS)).steps
        )
        assert self.attempts(spark, run) == [1] * self.STEPS
