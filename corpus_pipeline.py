"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory, which also contains ``labels``. All stages but the last preserve
the input columns, including any extra ones. Every stage returns an empty result for empty input
and processes long texts without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.llm import mixing, recipe
from kentro.llm.packing import pack_pieces
from kentro.llm.quality_rules import drop_low_quality
from kentro.llm.repeats import strip_repeats
from kentro.llm.simhash import drop_near_duplicates
from kentro.session import build_session
from kentro.sinks.files import require_path_absent
from kentro.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Rows are evaluated independently, regardless of id. A null language forms its own stratum.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group.

    Texts with no words form a single group. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text and recompute ``n_chars``.

    Documents that become empty are dropped; texts that were already null or empty pass through
    unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    stripped_df = strip_repeats(docs, recipe.MIN_REPEAT_BYTES)
    return stripped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each document at most twice.

    Null is treated as a regular source. Texts with no words and rows with a null id are dropped,
    and the input is deduplicated by id.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    source_sizes = mixing.collect_source_sizes(doc_sizes)
    sampled_docs = mixing.sample_mix(
        doc_sizes, source_sizes, recipe.compute_mix_targets(source_sizes)
    )
    return mixing.select_mixed_documents(docs, sampled_docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    Rows are not deduplicated by id, so an upsampled document is packed twice. A null or empty text
    produces only the end-of-document token.
    """
    return pack_pieces(recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as a Parquet table in a new directory."""
    output = output or storage.new_output_path(spark, "corpus")
    require_path_absent(spark, output)
    docs = recipe.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}.parquet")
        docs = recipe.read_corpus_table(spark, output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--master", help="a Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    options = parser.parse_args()
    run(build_session(options.master), options.data, options.output)
