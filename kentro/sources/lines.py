"""Line tables: text files loaded as one row per line.

A line table has the columns ``file_name`` or ``file_id``, ``line_no`` (zero-based within each file)
and ``line``. Lines are split on LF, so lines from a CRLF file keep their trailing CR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro import limits, storage
from kentro.operators.skew import skew_safe_join, with_row_index, with_running_total
from kentro.storage import materialize, measure

_BYTE_ORDER_MARK = "\ufeff"
# File extensions that Spark recognizes as compressed.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def get_file_column(lines: DataFrame) -> str:
    """Return the name of the column that identifies the source file in a line table."""
    return "file_id" if "file_id" in lines.columns else "file_name"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column, without line numbers."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_lines(
    spark: SparkSession, path: str, partition_ddl: str | None = None
) -> DataFrame:
    """Read text files as a line table, preserving any byte order mark (BOM) in its line.

    ``partition_ddl``, such as ``"iteration bigint"``, declares a partition column stored as one
    level of ``name=value`` directories.
    """
    if partition_ddl and not storage.glob(spark, f"{path}/*=*"):
        name, dtype = partition_ddl.split()
        return read_lines(spark, path).withColumn(name, F.lit(None).cast(dtype))
    reader = spark.read.schema(", ".join(filter(None, ["line string", partition_ddl])))
    if storage.is_smaller_than(spark, path, limits.WHOLE_FILE_BYTES):
        return _number_whole_file_lines(reader.text(path, wholetext=True))
    return _number_split_lines(reader.text(path, lineSep="\n"))


def _number_whole_file_lines(files: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("line", r"\n\z", ""), "\n")
    numbered = files.filter(F.col("line") != "").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(lines).alias("line_no", "line"),
        *files.columns[1:],
    )
    return numbered.withColumn("line_no", F.col("line_no").cast("bigint"))


def _number_split_lines(text_df: DataFrame) -> DataFrame:
    """Number lines within each file split, offset by the line counts of the preceding splits.

    Split boundaries depend on the current cluster size, so the input is materialized first. Spark
    strips a file's leading BOM in this read mode. The BOM is restored for uncompressed files whose
    size exceeds the total size of their lines by exactly the length of a BOM.
    """
    lines = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_size").alias("_file_bytes"),
            F.monotonically_increasing_id().alias("line_no"),
            "*",
        )
    )
    split_keys = ["file_name", "_split"]
    file_window = Window.partitionBy("file_name")
    split_stats = lines.groupBy(*split_keys, "_file_bytes").agg(
        F.count("*").alias("size"),
        F.min("line_no").alias("first"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    offset = (
        F.sum("size").over(file_window.orderBy("_split"))
        - F.col("size")
        - F.col("first")
    )
    # A BOM is three bytes. The gap is two if the last line lacks the newline counted for it.
    has_bom_gap = (F.col("_file_bytes") - F.sum("bytes").over(file_window)).isin(2, 3)
    has_bom = has_bom_gap & ~F.col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
    split_info = split_stats.select(
        *split_keys, offset.alias("_shift"), has_bom.alias("_is_marked")
    )

    line_no = F.col("line_no") + F.col("_shift")
    bom = F.when(F.col("_is_marked") & (line_no == 0), _BYTE_ORDER_MARK)
    updated_cols = {
        "line_no": line_no,
        "line": F.coalesce(F.concat(bom, "line"), "line"),
    }
    numbered = skew_safe_join(lines, split_info, split_keys).withColumns(updated_cols)
    return numbered.drop("_split", "_file_bytes", "_shift", "_is_marked")


def with_global_line_index(lines: DataFrame, index_col: str = "point_id") -> DataFrame:
    """Add a zero-based index across all lines, ordered by file and line number.

    Contiguous line numbers need only a per-file offset, which avoids shuffling the lines. If any
    file has gaps, this falls back to a global sort.
    """
    file_col = get_file_column(lines)
    file_stats = lines.groupBy(file_col).agg(
        F.count("*").alias("size"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    file_stats, files_with_gaps = measure(
        file_stats, F.col("last") - F.col("first") >= F.col("size")
    )
    if files_with_gaps:
        return with_row_index(lines, [file_col, "line_no"], index_col)
    running_totals = with_running_total(file_stats, [file_col], "size", "before")
    offsets = running_totals.select(
        file_col, (F.col("before") - F.col("first")).alias(index_col)
    )
    return skew_safe_join(lines, offsets, [file_col]).withColumn(
        index_col, F.col(index_col) + F.col("line_no")
    )
