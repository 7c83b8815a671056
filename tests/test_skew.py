"""Test the skew-handling utilities that distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kentro.operators import skew
from kentro.sinks.text import write_cluster_parts
from kentro.sources.results import read_cluster_parts, read_part_members
from tests.compare import assert_same_rows

KEYS = ["hot"] * 60 + [None] * 25 + ["a", "a", "b", "unknown"]
ROWS = [(key, 37 * i % 101) for i, key in enumerate(KEYS)]
LOOKUP_VALUES = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}


@pytest.fixture
def rows(table):
    return table(ROWS, "key string, value bigint").repartition(4)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_skew_safe_join_does_not_drop_or_duplicate_rows(
    rows, table, lower_limits, broadcast_bytes
):
    lower_limits(BROADCAST_BYTES=broadcast_bytes, TASK_ROWS=5)
    lookup_df = table(LOOKUP_VALUES.items(), "key string, fact int")
    expected_by_join_type = {
        "inner": [
            (*row, LOOKUP_VALUES[row[0]]) for row in ROWS if row[0] in LOOKUP_VALUES
        ],
        "left": [(*row, LOOKUP_VALUES.get(row[0])) for row in ROWS],
        "semi": [row for row in ROWS if row[0] in LOOKUP_VALUES],
        "anti": [row for row in ROWS if row[0] not in LOOKUP_VALUES],
    }
    for join_type, expected in expected_by_join_type.items():
        assert_same_rows(
            skew.skew_safe_join(rows, lookup_df, ["key"], join_type).collect(), expected
        )


def test_hot_key_is_distributed_across_partitions(
    rows, table, lower_limits, many_partitions
):
    lower_limits(BROADCAST_BYTES=0, TASK_ROWS=5)
    joined_df = skew.skew_safe_join(
        rows, table(LOOKUP_VALUES.items(), "key string, fact int"), ["key"]
    )
    key_partition_counts = Counter(
        joined_df.select("key", F.spark_partition_id()).collect()
    )
    assert max(key_partition_counts.values()) <= KEYS.count("hot") / 2


def test_row_index_and_running_total_span_partitions(rows, many_partitions):
    values = sorted(value for _, value in ROWS)
    indexed_df = skew.with_row_index(rows, ["value"], "position").select(
        "position", "value"
    )
    assert indexed_df.collect() == list(enumerate(values))
    totals_df = skew.with_running_total(rows, ["value"], "value", "before").select(
        "value", "before"
    )
    assert dict(totals_df.collect()) == {
        value: sum(values[:i]) for i, value in enumerate(values)
    }


def test_group_rows_are_indexed_in_bounded_blocks(rows, lower_limits, many_partitions):
    lower_limits(TASK_ROWS=7)
    blocks_df = skew.split_groups_into_blocks(rows, ["key"], ["value"], 7)
    hot_key_blocks = sorted(
        blocks_df.filter("key = 'hot'").groupBy("block", "blocks").count().collect()
    )
    assert hot_key_blocks == [(block, 9, 7 if block < 8 else 4) for block in range(9)]
    expected = [
        (key, value, sum(k == key and v < value for k, v in ROWS))
        for key, value in ROWS
    ]
    assert_same_rows(
        skew.with_group_row_index(rows, ["key"], ["value"], "position").collect(),
        expected,
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    numbers_df = spark.range(4000).withColumn("odd", F.col("id") % 2)
    top_df = skew.top_n_per_group(numbers_df, ["odd"], ["id"], count).select(
        "id", "place"
    )
    assert sorted(top_df.collect()) == [
        (number, number // 2 + 1) for number in range(2 * count)
    ]


def test_cluster_parts_round_trip(spark, table, tmp_path):
    members = [(7, x, 1) for x in (10, 3, -2, 3, 4)] + [(-1, 0, 0)]
    for _ in range(2):
        write_cluster_parts(
            table(members, "cluster_id int, x int, y int"), f"{tmp_path}/parts", 2
        )
    assert sorted(read_cluster_parts(spark, f"{tmp_path}/parts").collect()) == [
        (-1, 0, 1, "-1,0|0,0"),
        (7, 0, 2, "7,0|-2,1|3,1"),
        (7, 1, 2, "7,1|3,1|4,1"),
        (7, 2, 1, "7,2|10,1"),
    ]
    actual_df = read_part_members(spark, f"{tmp_path}/parts").orderBy(
        "cluster_id", "part", "pos"
    )
    assert actual_df.select("cluster_id", "x", "y").collect() == sorted(members)
