"""Settings and helpers shared by the predefined corpus jobs and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.llm.mixing import Source, compute_capped_targets
from kentro.llm.packing import tokenize_into_pieces
from kentro.llm.tokens import get_vocabulary_path
from kentro.sources.tables import read_table

# File names relative to TOKENIZER_DIR.
TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 100

# Weights are assigned round-robin to sources sorted by name. The mix is 1.5x the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

# Quality grades: harmful to a model, no training value, and suitable for training.
TOXIC, JUNK, CLEAN = 0, 1, 2

# Spark's minimum split size when reading a file.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to be split across all cores."""
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = storage.is_smaller_than(
        spark, f"{data_dir}/{table}.parquet", parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Derive each ``doc_id``'s ``grade`` from ``quality`` and ``toxic``; null if undetermined."""
    is_clean = (F.col("quality") > 0) & (F.col("toxic") == 0)
    grade = F.when(F.col("toxic") > 0, TOXIC).when(F.col("quality") == 0, JUNK)
    return labels.select("doc_id", grade.when(is_clean, CLEAN).alias("grade"))


def compute_mix_targets(source_sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
    """Compute each source's target word count from an ordered mapping of available word counts."""
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    return compute_capped_targets(source_sizes, weights, MIX_SCALE, MAX_EPOCHS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, get_vocabulary_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
