"""Jobs that compute silhouette scores. They never overwrite existing output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kentro.model import StopRule
from kentro.operators.assign import filter_valid_points
from kentro.operators.grouped_kmeans import fit_groups
from kentro.operators.members import CLUSTERING_KEYS, explode_members, filter_labelled
from kentro.operators.nearest_join import nearest_join
from kentro.operators.seeding import seed_from_first_points
from kentro.operators.silhouette import silhouette
from kentro.sinks.files import quarantine, require_path_absent
from kentro.sinks.text import write_indexed_silhouette, write_silhouette
from kentro.sources.layouts import read_cluster_lists
from kentro.sources.lines import get_file_column


def score_cluster_files(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Score each file of cluster lists as one clustering, and write the scores to ``scores``.

    The ``index`` table maps output lines to their input files. A file with a malformed member is
    quarantined in ``refused``; with ``strict``, it fails the job.
    """
    require_path_absent(lines.sparkSession, output)
    file_column = get_file_column(lines)
    parsed = read_cluster_lists(lines)
    members = explode_members((parsed.strictly() if strict else parsed.rows).drop("n"))
    scores = silhouette(members, [file_column])
    written = write_indexed_silhouette(
        scores, f"{output}/scores", file_column, f"{output}/index"
    )
    quarantine(parsed.rejected, f"{output}/refused")
    return written


def score_table(
    df: DataFrame, output: str, by: Sequence[str] = CLUSTERING_KEYS
) -> None:
    """Score a table of labelled points and write the scores as text."""
    require_path_absent(df.sparkSession, output)
    write_silhouette(silhouette(filter_labelled(df), by), output)


def fit_label_score(
    points: DataFrame,
    by: Sequence[str],
    id_column: str,
    k: int,
    output: str,
    rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit, label and score each group, using its first ``k`` points as the initial centroids.

    Each stage writes a Parquet table (``centroids``, ``labels``, ``scores``) that the next reads.
    """
    spark = points.sparkSession
    require_path_absent(spark, output)

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    points = filter_valid_points(points).select(id_column, *by, "x", "y")
    seeds = seed_from_first_points(points, k, id_column, by)
    centroids = write_and_reload(fit_groups(points, by, seeds, rule), "centroids")
    labels = write_and_reload(nearest_join(points, centroids, by), "labels")
    return write_and_reload(silhouette(labels, by), "scores")
