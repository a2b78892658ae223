"""Compute document lengths from unindexed flat token files by scanning for the end-of-document token.

Files are split into fixed-size blocks, so large files are read by many tasks. Each block reports its separator
positions. A prefix scan over each block's separator count and last separator position then gives the number of
preceding documents and the start offset of the document that continues into the block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltone.llm.arrays import list_array
from reeltone.llm.frames import stored
from reeltone.sources.filesystem import read_range

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 16


def document_lengths(
    spark: SparkSession,
    folder: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files under `folder`: file, ordinal, start, n_tokens and is_closed.

    `ordinal` is the zero-based document index within a file, and `start` is a token offset. `n_tokens` excludes the
    separator, so consecutive separators produce an empty document. Tokens after a file's last separator form an
    unclosed document. Trailing bytes that do not form a whole token are ignored. Empty files and folders produce no
    rows, and files with identical content are not deduplicated.
    """
    blocks = stored(
        _find_document_ends(
            _list_blocks(spark, folder, dtype, block_tokens), end_id, dtype
        ),
        "separators",
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks) + 1, F.lit(0)).alias(
            "open_since"
        ),
    )
    ends = blocks.join(block_offsets, ["file", "first"]).select(
        "*", F.posexplode("ends").alias("index", "end")
    )
    start = F.coalesce(F.get("ends", F.col("index") - 1) + 1, "open_since")
    return ends.select(
        "file",
        (F.col("documents_before") + F.col("index")).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("is_closed"),
    )


def _list_blocks(
    spark: SparkSession, folder: str, dtype: str, block_tokens: int
) -> DataFrame:
    """Return each block's file, first token offset and size, using only the file listing."""
    n_tokens = F.expr(f"length div {np.dtype(dtype).itemsize}")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files = listing.select(
        F.col("path").alias("file"), n_tokens.alias("file_tokens")
    ).filter("file_tokens > 0")
    (n_blocks,) = files.agg(F.sum(F.ceil(F.col("file_tokens") / block_tokens))).first()
    blocks = files.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))),
    )
    sized_blocks = blocks.withColumn(
        "size", F.least(F.col("file_tokens") - F.col("first"), F.lit(block_tokens))
    )
    return sized_blocks.repartition(
        math.ceil((n_blocks or 1) / BLOCKS_PER_TASK), "file", "first"
    )


def _find_document_ends(blocks: DataFrame, end_id: int, dtype: str) -> DataFrame:
    """Find the file-relative document end offsets in each block. EOF ends an unclosed document."""
    itemsize = np.dtype(dtype).itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, file_tokens, first, size in zip(*batch.to_pydict().values()):
                tokens = np.frombuffer(
                    read_range(file, first * itemsize, size * itemsize), dtype, size
                )
                ends = first + np.flatnonzero(tokens == end_id)
                if first + size == file_tokens and tokens[-1] != end_id:
                    ends = np.append(ends, file_tokens)
                if len(ends):
                    block_cols = {
                        "file": [file],
                        "file_tokens": [file_tokens],
                        "first": [first],
                    }
                    end_cols = {
                        "n_ends": [len(ends)],
                        "last_end": ends[-1:],
                        "ends": list_array(ends, [0, len(ends)]),
                    }
                    yield pa.record_batch(block_cols | end_cols)

    return blocks.mapInArrow(
        scan_blocks,
        "file STRING, file_tokens BIGINT, first BIGINT, n_ends BIGINT, last_end BIGINT, ends ARRAY<BIGINT>",
    )
