"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps are UTC stored without a zone, so days and hours ignore the session time zone.
SCHEMAS = {
    "point_lines": "file_id bigint, line_no bigint, line string, arrived_at timestamp_ntz",
    "centroid_lines": "file_name string, line_no bigint, line string",
    "cluster_lines": "file_id bigint, line_no bigint, line string",
    "vector_centroid_lines": "file_name string, line_no bigint, line string",
    "points": (
        "point_id bigint, dataset_id bigint, x int, y int, observed_at timestamp_ntz, extra string"
    ),
    "start_centroids": "list_name string, ord bigint, cx int, cy int",
    "point_feed": (
        "event_id bigint, dataset_id bigint, x int, y int, "
        "observed_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "point_fixes": (
        "fix_id bigint, point_id bigint, deleted boolean, x int, y int, changed_at timestamp_ntz"
    ),
    "centroid_history": "run_id bigint, iteration bigint, ord bigint, cx int, cy int",
    "shard_sums": (
        "report_id bigint, model_id bigint, cx int, cy int, sum_x bigint, sum_y bigint, n bigint"
    ),
    "labelled_points": "member_id bigint, clustering_id bigint, cluster_id bigint, x int, y int",
    "feature_rows": "row_id bigint, batch_id bigint, features array<double>, class_name string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def start_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read a named list of initial centroids from ``start_centroids``: ``ord``, ``cx``, ``cy``."""
    centroids = read_table(spark, data_dir, "start_centroids")
    return centroids.filter(F.col("list_name") == list_name).drop("list_name")


def read_file_lines(
    spark: SparkSession, data_dir: str, table_name: str, file_name: str
) -> DataFrame:
    """Read the lines of a single file from a line table."""
    return read_table(spark, data_dir, table_name).filter(
        F.col("file_name") == file_name
    )
