"""Output folders with atomic commits, so jobs are safe to rerun.

Every write goes to a new subfolder, a *part*, and becomes visible only once its commit marker exists. Failed or
retried writes therefore never expose partial output, and no renames or deletes are needed, which suits object stores.
A part covers a range of batch IDs and supersedes the parts within that range. Assumes a single writer at a time.

Parts are stored under `_parts`, which readers of the root folder ignore, so they cannot mix stale and current rows.
External tools should be given the path of the current part instead.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.runtime import create_dataframe
from reeltone.sources import filesystem

# Compaction merges this many parts of equal span into one, which keeps write amplification logarithmic.
MERGE_FAN_IN = 16


class Part(NamedTuple):
    first: int
    last: int
    path: str


def _next_batch_id(parts: Sequence[Part]) -> int:
    return parts[-1].last + 1 if parts else 0


class OutputFolder:
    """Manages the committed parts of a folder, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts_path = f"{self.path}/_parts"

    def _all_parts(self) -> list[Part]:
        marker_names = filesystem.names_in(self.spark, f"{self.path}/_committed")
        return [
            Part(*map(int, name.split("-")[:2]), f"{self.parts_path}/part={name}")
            for name in marker_names
        ]

    def parts(self) -> list[Part]:
        """Return the active (not superseded) parts, oldest first."""
        active_parts = []
        for part in sorted(
            self._all_parts(), key=lambda part: (part.first, -part.last)
        ):
            if not active_parts or part.last > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def superseded(self) -> list[str]:
        """Return the paths of superseded parts. Deleting them is left to the owner's retention policy."""
        return sorted(part.path for part in set(self._all_parts()) - set(self.parts()))

    def commit(
        self, first_batch: int, last_batch: int, write_fn: Callable[[str], None]
    ) -> Part:
        """Write a new part with `write_fn` and commit it as batches `first_batch` through `last_batch`."""
        name = f"{first_batch:08d}-{last_batch:08d}-{uuid.uuid4().hex[:12]}"
        part = Part(first_batch, last_batch, f"{self.parts_path}/part={name}")
        write_fn(part.path)
        filesystem.create_marker(self.spark, f"{self.path}/_committed/{name}")
        return part

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Commit a part that supersedes all earlier parts and return its path."""
        return self.commit(0, _next_batch_id(self.parts()), write_fn).path

    def current(self) -> str:
        """Return the latest part's path, or the folder's own path if it has no parts (e.g. written externally)."""
        parts = self.parts()
        return parts[-1].path if parts else self.path


class StoredTable:
    """A Parquet table with exactly-once batch appends.

    With `merge`, the table is keyed: `merge` reduces the rows of each key to one, for example by keeping the latest or
    summing counts, and must be associative. Write cost then depends only on the batch size, and parts are merged on
    read.

    The writer lists the folder once and then tracks its parts in memory, so per-batch cost does not grow over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self.schema = schema
        self.merge = merge
        self.partition_by = list(partition_by)
        self._known_parts: list[Part] | None = None

    def has_batch(self, batch: int) -> bool:
        return batch < _next_batch_id(self._own_parts())

    def add(self, rows: DataFrame, batch: int | None = None) -> bool:
        """Commit `rows` as `batch` (default: the next batch). Return False without writing if already committed."""
        if batch is None:
            self._known_parts = self.folder.parts()
            batch = _next_batch_id(self._known_parts)
        if self.has_batch(batch):
            return False
        self._commit(batch, batch, self.merge(rows) if self.merge else rows)
        if self.merge:
            self._compact(batch)
        return True

    def read(self) -> DataFrame:
        return self._read(self.folder.parts())

    def read_since(self, batch: int) -> DataFrame:
        """Read `batch` and all later batches. Only for use by the writer of a table without `merge`."""
        return self._read([part for part in self._own_parts() if part.first >= batch])

    def _own_parts(self) -> list[Part]:
        if self._known_parts is None:
            self._known_parts = self.folder.parts()
        return self._known_parts

    def _commit(self, first_batch: int, last_batch: int, rows: DataFrame) -> None:
        # Invalidate the cache first: after a failure, only a fresh listing shows whether the part was committed.
        earlier_parts, self._known_parts = [
            part for part in self._own_parts() if part.last < first_batch
        ], None
        new_part = self.folder.commit(
            first_batch, last_batch, rows.write.partitionBy(self.partition_by).parquet
        )
        self._known_parts = [*earlier_parts, new_part]

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.parts_path
        )
        df = reader.parquet(*(part.path for part in parts)).drop("part")
        return self.merge(df) if self.merge and len(parts) > 1 else df

    def _compact(self, batch: int) -> None:
        span = 1
        while (batch + 1) % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        parts_to_compact = (
            [part for part in self._own_parts() if part.first > batch - span]
            if span > 1
            else []
        )
        if len(parts_to_compact) > 1:
            self._commit(parts_to_compact[0].first, batch, self._read(parts_to_compact))


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `merge` function that groups by `keys` and sums all other columns."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table published at `path` with `rows` and return a DataFrame over the written files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        OutputFolder(rows.sparkSession, path).replace(rows.write.parquet)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(OutputFolder(spark, path).current())
