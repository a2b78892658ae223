"""Tests for keyed joins (broadcast and shuffle) and the array helpers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltone.llm.arrays import flatten_texts, batch_slices, rebatch_by_group
from reeltone.llm.frames import (
    KeyedTable,
    fingerprint,
    build_row_flags,
    drop_flagged_rows,
    with_group_totals,
)
from reeltone.runtime import create_dataframe
from tests.support import physical_plan


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    pairs = [(None, None), ("", None), (None, ""), ("a", "b"), ("ab", ""), ("a", "b")]
    assert (
        create_dataframe(spark, pairs, "a STRING, b STRING")
        .select(fingerprint("a", "b"))
        .distinct()
        .count()
        == 5
    )


def test_skewed_key_in_large_table_is_spread_across_partitions(
    spark, as_if_large, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr(
        "id", "IF(id < 800, NULL, id) AS group", "'mine' AS _found", "1 AS _SALT"
    )
    totals_df = with_group_totals(df, ["group"], "total", F.col("id"), ids=F.col("id"))
    assert totals_df.columns == [
        *df.columns,
        "total",
    ] and "SortMergeJoin" in physical_plan(totals_df)
    actual = totals_df.select(
        "id", "total.ids", "_found", F.spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (n, sum(range(800)) if n < 800 else n, "mine") for n in range(900)
    ]
    assert len({partition_id for n, _, _, partition_id in actual if n < 800}) == 8


@pytest.mark.parametrize(
    "marked_id", [0, 850], ids=["the repeated row is marked", "another is"]
)
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, as_if_large, session_setting, marked_id
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900, numPartitions=45).selectExpr("IF(id < 800, 0, id) AS id")
    row_key = fingerprint("id")
    flags = build_row_flags(
        df.withColumn("row_key", row_key), F.when(F.col("id") == marked_id, True)
    )
    row_partitions = (
        flags.attach(df, row_key, "entry", row_key)
        .select("id", F.spark_partition_id())
        .collect()
    )
    assert len({partition_id for n, partition_id in row_partitions if n == 0}) >= 6
    expected = [n for n in [0] * 800 + list(range(800, 900)) if n != marked_id]
    assert (
        sorted(n for (n,) in drop_flagged_rows(df, row_key, flags).collect())
        == expected
    )


def test_small_table_is_broadcast_and_unmatched_keys_return_null(spark):
    lookup = KeyedTable(
        create_dataframe(spark, [(1, 5)], "key BIGINT, weight BIGINT"), "key", "weight"
    )
    joined_df = lookup.attach(spark.range(2), F.col("id"), "entry", F.col("id"))
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert sorted(map(tuple, joined_df.select("id", "entry.weight").collect())) == [
        (0, None),
        (1, 5),
    ]


def test_batch_slices_splits_at_size_limit_and_keeps_oversized_items():
    assert [
        (batch.start, batch.stop) for batch in batch_slices([2, 2, 9, 0, 1, 3], 4)
    ] == [(0, 2), (2, 3), (3, 6)]


def test_flatten_texts_handles_sliced_array():
    data, offsets = flatten_texts(pa.array(["skipped", "é", None, "ab"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])


def test_rebatch_by_group_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 4], [4])
    ]
    rebatched = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [([1], [0, 1]), ([2, 2, 2, 3], [0, 3, 4]), ([4, 4], [0, 2])]
