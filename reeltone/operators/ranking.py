"""Ranking and row numbering that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.operators.lookup import LookupTable
from reeltone.runtime import checkpoint, create_dataframe


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark applies the limit within every task before the shuffle, so a skewed group shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _with_partition_positions(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, then add the partition ID `_slice` and a row ID `_serial` that is consecutive per partition."""
    return checkpoint(df).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based global row number in a total order, using a distributed sort and per-partition offsets."""
    indexed = _with_partition_positions(df.orderBy(*order_by))
    partition_stats = sorted(
        indexed.groupBy("_slice")
        .agg(F.count("*").alias("n"), F.min("_serial").alias("start"))
        .collect()
    )
    offsets = accumulate((stats.n for stats in partition_stats), initial=0)
    id_offsets = [
        (stats["_slice"], offset - stats.start)
        for stats, offset in zip(partition_stats, offsets)
    ]
    offset_table = create_dataframe(
        df.sparkSession, id_offsets, "_slice INT, _shift BIGINT"
    )
    row_number = F.col("_serial") + F.col("_shift")
    return indexed.join(F.broadcast(offset_table), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_record_keys(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add a unique, deterministic surrogate key made of the text's MD5 digest and an occurrence number.

    Duplicates are counted per partition first, so a heavily skewed text is still numbered across many tasks. They are
    ordered by the other columns; fully identical rows are interchangeable. Digests are shuffled instead of the text,
    and each record then looks up the offset for its run of duplicates. Most tables have few such runs.
    """
    other_cols = [column for column in df.columns if column != text_col]
    hashed = df.withColumn("_digest", F.coalesce(F.md5(text_col), F.lit("null")))
    indexed = _with_partition_positions(
        hashed.sortWithinPartitions("_digest", *other_cols)
    )
    run_cols = ["_digest", *other_cols, "_slice"]
    run_key = F.md5(F.to_json(F.struct(run_cols))).alias("_run")

    runs = indexed.groupBy(run_cols).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    numbered_runs = runs.withColumn(
        "_last_copy",
        F.sum("_size").over(Window.partitionBy("_digest").orderBy(run_cols)),
    )
    offset = (F.col("_last_copy") - F.col("_last_serial")).alias("_shift")
    offsets = LookupTable(
        checkpoint(
            numbered_runs.filter(F.col("_last_copy") > 1).select(run_key, offset)
        ),
        "_run",
    )
    key = F.concat_ws(
        ":", "_digest", F.coalesce(F.col("_serial") + F.col("_shift"), F.lit(1))
    )
    return offsets.attach_to(indexed.select("*", run_key)).select(
        key.alias(output_col), *df.columns
    )
