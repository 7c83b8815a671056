"""Command-line interface for fitting, labelling, convergence checks, scoring and built-in jobs.

Each command prints one line of JSON. The exit status is 0 if the job completed, whether or not it
converged, 1 if it failed, and 2 for invalid arguments, which are rejected before Spark starts.
"""

from __future__ import annotations

import argparse
import json
import posixpath
import sys
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import catalog
from kentro.errors import KentroError
from kentro.model import StopRule
from kentro.operators.convergence import has_converged
from kentro.operators.vectors import VECTOR_STOP_RULE, assign_vectors
from kentro.plans.labelling import label_files, label_table
from kentro.plans.programs import PROGRAMS, RunConfig, run_on_lines, run_program
from kentro.plans.scoring import score_cluster_files
from kentro.plans.vectors import fit_centre_file
from kentro.session import build_session
from kentro.sinks.files import safe_overwrite_writer
from kentro.sources.layouts import read_start_list
from kentro.sources.lines import read_lines
from kentro.sources.results import read_model, read_vector_model

Job = Callable[[SparkSession], dict]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        job = arguments.prepare(arguments)
    except ValueError as error:
        parser.error(str(error))
    try:
        print(json.dumps(job(build_session(arguments.master))))
    except (KentroError, PySparkException, Py4JError) as error:
        print(f"kentro {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kentro", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, stop_rule in PROGRAMS.items():
        qualifier = "up to" if stop_rule.stop_early else "exactly"
        suffix = ", then label every point" if name == "label" else ""
        summary = f"k-means, {qualifier} {stop_rule.max_steps} step(s){suffix}"
        command = subparsers.add_parser(name, help=summary)
        command.add_argument("--points", required=True, help="files of x,y lines")
        command.add_argument("--start", required=True, help="one file of cx,cy lines")
        command.add_argument("--output", required=True, help="folder for all results")
        command.add_argument(
            "--max-steps", type=int, help=f"default: {stop_rule.max_steps}"
        )
        command.add_argument(
            "--threshold", type=float, help=f"default: {stop_rule.threshold}"
        )
        command.add_argument(
            "--parquet", action="store_true", help="--points is a table with x, y"
        )
        command.add_argument(
            "--strict", action="store_true", help="fail on any invalid line"
        )
        command.add_argument(
            "--resume", action="store_true", help="go on from the saved steps"
        )
        command.set_defaults(prepare=_prepare_program)

    command = subparsers.add_parser("assign", help="label points with a saved model")
    command.add_argument("--points", required=True, help="files of x,y lines")
    command.add_argument("--model", required=True, help="one file of cx,cy lines")
    command.add_argument("--output", required=True, help="folder for all results")
    command.add_argument(
        "--parquet", action="store_true", help="--points is a table with x, y"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )
    command.set_defaults(prepare=_prepare_assignment)

    command = subparsers.add_parser(
        "vectors", help="k-means on real vectors, then label every row"
    )
    command.add_argument(
        "--points", required=True, help="a Parquet table with an array column"
    )
    command.add_argument("--column", default="features", help="default: %(default)s")
    command.add_argument(
        "--start", required=True, help="one file of id,f1,...,fd lines"
    )
    command.add_argument("--output", required=True, help="folder for all results")
    command.add_argument("--max-steps", type=int, help="default: %(default)s")
    command.add_argument("--threshold", type=float, help="default: %(default)s")
    command.set_defaults(
        prepare=_prepare_vectors,
        max_steps=VECTOR_STOP_RULE.max_steps,
        threshold=VECTOR_STOP_RULE.threshold,
    )

    command = subparsers.add_parser("converged", help="compare two centroid files")
    command.add_argument(
        "--previous", required=True, help="the earlier file of cx,cy lines"
    )
    command.add_argument(
        "--current", required=True, help="the later file of cx,cy lines"
    )
    command.add_argument("--threshold", type=float, default=0.5, help="default: 0.5")
    command.set_defaults(prepare=_prepare_comparison)

    command = subparsers.add_parser("silhouette", help="score files of cluster lists")
    command.add_argument(
        "--clusters", required=True, help="files of head|x,y|x,y lines"
    )
    command.add_argument(
        "--output", required=True, help="folder that must not exist yet"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on any malformed member"
    )
    command.set_defaults(prepare=lambda arguments: partial(_run_scoring, arguments))

    jobs = catalog.discover_builtin_jobs()
    command = subparsers.add_parser(
        "job",
        help="run a ready-made job on a data folder",
        epilog="\n".join(
            f"{name}: {catalog.get_job_summary(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    command.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    command.add_argument(
        "--output", required=True, help="folder that must not exist yet"
    )
    command.set_defaults(prepare=lambda arguments: partial(_run_builtin_job, arguments))
    return parser


def _validate_no_path_overlap(points_path: str, output_dir: str) -> None:
    """Reject an input path at or under the output directory, whose contents get overwritten."""
    if f"{posixpath.abspath(points_path)}/".startswith(
        f"{posixpath.abspath(output_dir)}/"
    ):
        raise ValueError("--points must lie outside the --output folder")


def _prepare_program(arguments: argparse.Namespace) -> Job:
    config = RunConfig(
        arguments.command,
        arguments.output,
        arguments.max_steps,
        arguments.threshold,
        arguments.resume,
    )
    _validate_no_path_overlap(arguments.points, arguments.output)

    def job(spark: SparkSession) -> dict:
        if arguments.parquet:
            points = spark.read.parquet(arguments.points)
            return run_program(
                config, points, read_model(spark, arguments.start)
            ).report()
        centroid_lines = read_lines(spark, arguments.start)
        point_lines = read_lines(spark, arguments.points)
        return run_on_lines(
            config, point_lines, centroid_lines, arguments.strict
        ).report()

    return job


def _prepare_assignment(arguments: argparse.Namespace) -> Job:
    _validate_no_path_overlap(arguments.points, arguments.output)
    labels_dir = posixpath.join(arguments.output, "labels")

    def job(spark: SparkSession) -> dict:
        if arguments.parquet:
            points = spark.read.parquet(arguments.points)
            model = read_model(spark, arguments.model)
            labels_df = label_table(
                points, model, f"{arguments.output}/quarantine/points"
            )
            safe_overwrite_writer(labels_df, labels_dir).parquet(labels_dir)
        else:
            points = read_lines(spark, arguments.points)
            model = read_lines(spark, arguments.model)
            label_files(points, model, arguments.output, arguments.strict)
        return {"labels": labels_dir}

    return job


def _prepare_vectors(arguments: argparse.Namespace) -> Job:
    _validate_no_path_overlap(arguments.points, arguments.output)
    stop_rule = StopRule(arguments.max_steps, arguments.threshold)
    labels_dir = f"{arguments.output}/labels"

    def job(spark: SparkSession) -> dict:
        initial_centres = read_vector_model(spark, arguments.start)
        vectors_df = spark.read.parquet(arguments.points)
        fit = fit_centre_file(
            vectors_df, arguments.column, initial_centres, arguments.output, stop_rule
        )
        labels_df = assign_vectors(
            vectors_df, arguments.column, fit.centres if fit.sizes else initial_centres
        )
        safe_overwrite_writer(labels_df, labels_dir).parquet(labels_dir)
        return {
            "converged": fit.converged,
            "iterations": fit.iterations,
            "k": len(fit.sizes),
        }

    return job


def _prepare_comparison(arguments: argparse.Namespace) -> Job:
    threshold = StopRule(threshold=arguments.threshold).threshold

    def job(spark: SparkSession) -> dict:
        def read_centroids(path: str) -> DataFrame:
            return read_start_list(read_lines(spark, path)).strictly()

        previous_df = read_centroids(arguments.previous)
        current_df = read_centroids(arguments.current)
        return has_converged(previous_df, current_df, threshold).first().asDict()

    return job


def _run_scoring(arguments: argparse.Namespace, spark: SparkSession) -> dict:
    lines = read_lines(spark, arguments.clusters)
    scores_df = score_cluster_files(lines, arguments.output, arguments.strict)
    summary_df = scores_df.agg(
        F.count("*").alias("members"), F.avg("silhouette").alias("mean_silhouette")
    )
    return summary_df.first().asDict()


def _run_builtin_job(arguments: argparse.Namespace, spark: SparkSession) -> dict:
    job = catalog.discover_builtin_jobs()[arguments.name]
    result_df = catalog.run_and_save_job(spark, job, arguments.data, arguments.output)
    return {"job": arguments.name, "rows": result_df.count()}
