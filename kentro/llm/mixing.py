"""Mix sources to target weights, producing shards that are each an unbiased sample of the mix.

Each source's documents are concatenated in random order, once per epoch, and the resulting stream
is split into blocks with a fixed word count. A binary tree over the shards divides the sources'
exact block quotas using multivariate hypergeometric draws. This gives the same distribution as a
global shuffle of all blocks (Sanders et al., "Efficient Parallel Random Sampling", 2018), without
a sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.errors import ModelTooLargeError
from kentro.functions.geometry import truncated_divide
from kentro.llm.arrays import concat_ranges
from kentro.llm.corpus import (
    WORD,
    deduplicate_by_key,
    add_shuffled_offsets,
    text_or_empty,
)
from kentro.operators.skew import skew_safe_join, get_task_count
from kentro.storage import materialize

Source = str | None

# Maximum number of sources in a mix, since their weights and quotas are held in memory.
MAX_SOURCES = 1_000_000

# NumPy's hypergeometric sampler needs under a billion items, so very large mixes use larger blocks.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class ShardingConfig:
    """Output layout: at least ``min_shards`` shards, each of up to about ``shard_words`` words."""

    min_shards: int = 64
    shard_words: int = 1 << 24
    block_words: int = 1024
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialised so the text is read once.

    Null text has size 0, and a null source is treated as a regular source. Rows with a null id are
    dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")
    )
    return materialize(
        deduplicate_by_key(docs).select(
            "doc_id", F.col("source").cast("string"), word_count
        )
    )


def collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total word count per source, in code point order with null last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ModelTooLargeError(
            f"a mix has at most {MAX_SOURCES} sources; group them first"
        )
    return dict(rows)


def compute_capped_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    scale: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``scale`` times the total words by weight, capping each source at ``max_epochs``.

    A capped source's excess is redistributed among the others. A source without a weight gets a
    target of 0. If every source reaches its cap, the mix is smaller than requested.
    """
    positive_weights = {
        s: Fraction(weights[s]) for s in source_sizes if weights.get(s, 0) > 0
    }
    remaining_words = Fraction(scale) * sum(source_sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(source_sizes, Fraction(0))
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(
            uncapped_target, Fraction(max_epochs) * source_sizes[source]
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def sample_mix(
    doc_sizes: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Sample documents up to each source's target, returning one row per document and epoch.

    The columns are ``doc_id``, ``size``, ``epoch``, ``words``, ``shard`` and ``turn``. For each
    source, ``words`` sums to the rounded target. It equals the document's full size, except in the
    final sample, which is truncated at the target. No document is repeated until its source is
    exhausted, and empty documents are never sampled. A document that spans several blocks is
    assigned entirely to the shard of its first block. Sorting a shard by ``turn`` puts it in random
    order. The result depends only on ids, sizes and the seed. Empty input produces empty output.
    """
    spark = doc_sizes.sparkSession
    target_words = {
        s: round(targets[s])
        for s, words in source_sizes.items()
        if words and targets.get(s)
    }
    total_words = sum(target_words.values())
    block_words = max(config.block_words, -(-total_words // _MAX_BLOCKS))
    num_shards = max(config.min_shards, -(-total_words // config.shard_words))
    quotas = np.array(
        [-(-words // block_words) for words in target_words.values()], np.int64
    )

    source_rows = [
        (s, index, source_sizes[s], words)
        for index, (s, words) in enumerate(target_words.items())
    ]
    sources = create_small_dataframe(
        spark, source_rows, "source string, number bigint, lap bigint, wanted bigint"
    )
    docs = skew_safe_join(
        doc_sizes.filter(F.col("size") > 0), sources, ["source"]
    ).drop("source")
    docs = add_shuffled_offsets(
        docs, "number", ["doc_id"], F.col("size"), "offset", config.seed
    )

    last_epoch = truncated_divide(F.col("wanted") - F.col("offset") - 1, F.col("lap"))
    stream_offset = F.col("epoch") * F.col("lap") + F.col("offset")
    samples = (
        docs.filter(F.col("offset") < F.col("wanted"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("block", truncated_divide(stream_offset, F.lit(block_words)))
    )
    # Force a sort-merge join: Spark estimates one row per shard and would broadcast the blocks.
    block_assignments = assign_blocks_to_shards(
        spark, quotas, num_shards, config.seed
    ).hint("merge")
    return samples.join(block_assignments, ["number", "block"]).select(
        "doc_id",
        "size",
        "epoch",
        F.least("size", F.col("wanted") - stream_offset).alias("words"),
        "shard",
        F.xxhash64("doc_id", "epoch", F.lit(config.seed)).alias("turn"),
    )


def select_mixed_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the full ``docs`` row for each sample, grouped by shard and randomly ordered in each.

    A source's final, truncated sample is included only if it covers at least half of its document.
    """
    doc_rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    included_samples = samples.filter(2 * F.col("words") >= F.col("size")).select(
        "doc_id", "shard", "turn"
    )
    num_partitions = get_task_count(docs.sparkSession)
    partitioned = doc_rows.join(included_samples, "doc_id").repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "turn").select("row.*")


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` for each ``block`` of each source, identified by its index ``number``.

    Each shard computes its blocks independently. It gets a range of each source's draws, which a
    per-source permutation maps to blocks. The ranges are disjoint, so each block is assigned
    exactly once.
    """
    rng = np.random.default_rng([seed])
    strides = np.array(
        [_random_coprime(quota, rng) for quota in quotas.tolist()], np.int64
    )
    shifts = rng.integers(np.maximum(quotas, 1))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            blocks = (
                concat_ranges(starts, counts) * strides[source_ids] + shifts[source_ids]
            ) % quotas[source_ids]
            yield pa.record_batch(
                {
                    "number": source_ids,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard),
                }
            )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "number bigint, block bigint, shard bigint"
    )


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the split tree to ``shard`` and return its start offset and block count per source.

    Each node is seeded by its shard range, so all shards under it compute the same split. Shard
    sizes differ by at most one block.
    """
    total_blocks = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_blocks = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        rng = np.random.default_rng([seed, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, left_blocks)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            starts = starts + left_quotas
            low = middle
    return starts, quotas


def _random_coprime(modulus: int, rng: np.random.Generator) -> int:
    while math.gcd(stride := int(rng.integers(1, modulus + 2)), modulus) != 1:
        pass
    return stride
