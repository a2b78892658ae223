"""Spark session utilities for all jobs: shared scratch space, checkpoints, partition sizing and concurrency."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone.sources import filesystem

TARGET_PARALLELISM = 64


def start_session(app_name: str = "reeltone") -> SparkSession:
    """Get or create a session for the CLI. The master, memory and shared folder come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session for the duration of the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = Path(tempfile.gettempdir(), f"reeltone-{uuid.uuid4().hex}").as_uri()
    filesystem.make_temporary_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder inside the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder. The result survives executor loss and keeps its partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores. Larger scans are never shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key_col)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def task_count(total_units: int, least: int, most: int) -> int:
    """Return the number of tasks to use for `total_units` of work.

    No task gets more than `most` units. The count doubles, up to `TARGET_PARALLELISM`, as long as each task still gets
    a minimum of `least` units. It is independent of cluster size, so a seeded fit is reproducible on any cluster.
    """
    power_of_two_tasks = 1 << (max(total_units // least, 1).bit_length() - 1)
    return max(
        math.ceil(total_units / most), min(power_of_two_tasks, TARGET_PARALLELISM)
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small configuration table to the driver, raising ValueError if it has more than `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return collected


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python values, such as user-entered sentences or report rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark jobs concurrently, up to `max_workers` at a time, and return their results in order.

    Model fitting runs as a sequence of short stages, so a single fit leaves the cluster idle between stages.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
