"""Predefined corpus jobs over a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.arrow import create_small_dataframe
from kentro.llm import mixing, recipe
from kentro.llm.ordinal_quality import fit_ordinal, grade_documents
from kentro.llm.packing import pack_pieces
from kentro.llm.permutation_index import build_index, search
from kentro.llm.quality_rules import apply_rules, add_quality_signals
from kentro.llm.recipe import read_corpus_table
from kentro.llm.repeats import remove_repeats
from kentro.llm.simhash import find_near_duplicates
from kentro.llm.token_files import read_documents, write_token_files
from kentro.llm.tokens import get_vocabulary_path
from kentro.llm.unigram_counts import Vocabulary, count_tokens
from kentro.operators.skew import skew_safe_join
from kentro.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    pieces = recipe.build_training_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids to Arrow files, then read back each document's offset, count and checksum."""
    output = output or storage.new_output_path(spark, "token-ids")
    tokenizer_path = get_vocabulary_path(recipe.TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"), output, tokenizer_path, end_id=2
    )
    stored_docs = read_documents(spark, output)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation, to budget a training run."""
    vocabulary = Vocabulary.from_sentencepiece(
        get_vocabulary_path(recipe.SENTENCEPIECE_MODEL_FILE)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-grade ordinal quality model and keep documents likely to be in the top grade."""
    ratings = recipe.labels_to_ratings(read_table(spark, data_dir, "labels"))
    model = fit_ordinal(read_table(spark, data_dir, "documents"), ratings)
    return grade_documents(
        read_corpus_table(spark, data_dir), model, min_grade=recipe.CLEAN
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    groups = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the sources by weight and report the number of words sampled from each document."""
    doc_sizes = mixing.compute_document_sizes(read_corpus_table(spark, data_dir))
    source_sizes = mixing.collect_source_sizes(doc_sizes)
    targets = recipe.compute_mix_targets(source_sizes)
    samples = mixing.sample_mix(doc_sizes, source_sizes, targets)
    sample_totals = samples.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.count("*").alias("uses")
    )
    rows = (
        (source, num_words, float(targets[source]))
        for source, num_words in source_sizes.items()
    )
    sources = create_small_dataframe(
        spark, rows, "source string, source_size bigint, target double"
    )
    report = skew_safe_join(
        doc_sizes.join(sample_totals, "doc_id", "left"), sources, ["source"]
    )
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "uses"
    return report.fillna(0, ["taken", "uses"]).select(*columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to bound the false rejection rate in every language."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    evaluated = apply_rules(
        add_quality_signals(docs).drop("text"), read_table(spark, data_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and report per-document counts and checksums."""
    return remove_repeats(
        read_corpus_table(spark, data_dir), recipe.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
