"""Backfill a streaming job by replaying historical tables through a file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.sources import filesystem
from reeltone.sources.deliveries import stream_deliveries, unpack_deliveries
from reeltone.sources.tables import read_table, stream_table
from reeltone.streaming.job import StreamingJob

# The arrival timestamp column of each replayable table.
ARRIVAL_TIME_COLUMNS = {
    "review_feed": "received_at",
    "late_labels": "labelled_at",
    "review_files": "delivered_at",
}


@dataclass(frozen=True)
class _ReplaySource:
    stream: DataFrame
    deliver: Callable[[DataFrame], object]


def _create_replay_source(job: StreamingJob, table_name: str) -> _ReplaySource:
    spark = job.spark
    folder = f"{job.folder}/inbox/{table_name}"
    filesystem.make_folder(spark, folder)
    if table_name == "review_files":
        return _ReplaySource(
            stream_deliveries(spark, folder),
            lambda files_df: unpack_deliveries(files_df, folder),
        )
    return _ReplaySource(
        stream_table(spark, folder, table_name),
        lambda df: df.write.mode("append").parquet(folder),
    )


def _split_into_periods(
    df: DataFrame, arrival_col: str, n_periods: int
) -> list[DataFrame]:
    """Split `df` by arrival time into `n_periods` periods of equal duration."""
    arrival_ts = F.unix_seconds(arrival_col)
    min_ts, max_ts = (
        bound or 0 for bound in df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    period = F.floor((arrival_ts - min_ts) * n_periods / (max_ts - min_ts + 1))
    return [df.filter(period == index) for index in range(n_periods)]


def replay(
    job: StreamingJob, tables_dir: str, *table_names: str, n_periods: int = 2
) -> DataFrame:
    """Backfill a job from the full history of the given tables and return its result.

    Rows are written to the job's inbox one period at a time. The job stops after each period and resumes from its
    checkpoint, as it does in scheduled runs. Rows that are replayed again are treated as redeliveries.
    """
    spark = job.spark
    sources = [_create_replay_source(job, name) for name in table_names]
    table_periods = [
        _split_into_periods(
            read_table(spark, tables_dir, name), ARRIVAL_TIME_COLUMNS[name], n_periods
        )
        for name in table_names
    ]
    for period_dfs in zip(*table_periods):
        for source, df in zip(sources, period_dfs):
            source.deliver(df)
        job.catch_up(*(source.stream for source in sources))
    return job.result()
