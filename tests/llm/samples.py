"""Synthetic documents for the tests."""

from __future__ import annotations

import random
import struct

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe

# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "row doc group start length ids offset sequence_id fingerprint component_id node spans kept "
    "size shard turn score place count n_words base_failed stratum grade _lane _rank a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ten ur sa é ßo ñu pra del in".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(60_000, seed=1)

# Rows are (doc_id, text, lang, source). IDs 5 and 6 have the same text, and row 7 is duplicated.
EDGE_CASE_ROWS = [
    (-3, generate_text(80, seed=2), "en", "web"),
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "de", "books"),
    (4, LONG_TEXT, "en", "books"),
    (5, generate_text(70, seed=3), None, "web"),
    (6, generate_text(70, seed=3), "fr", None),
    (7, generate_text(90, seed=4), "en", "Äpfel"),
    (7, generate_text(90, seed=4), "en", "Äpfel"),
    (
        8,
        "İz ΟΔΟΣ e\u0301 \u0301 a\u00a0b \x00 \x1c 😀 it's 2,5% <|endoftext|> Go!!",
        "en",
        "web",
    ),
    (2**40, "one", "en", "web"),
    (None, generate_text(60, seed=5), "en", "web"),
]
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CLASHING_NAMES``.

    Rows follow the layout of ``EDGE_CASE_ROWS``; ``lang`` and ``source`` are optional.
    """
    full_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = create_small_dataframe(
        spark, full_rows, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return docs.withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return [value for (value,) in struct.iter_unpack("<I", packed_ids)]
