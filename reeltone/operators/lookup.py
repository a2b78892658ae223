"""Skew-aware joins from large DataFrames of term occurrences to a lookup table keyed by term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.runtime import checkpoint

BROADCAST_BYTES = 128 << 20
HOT_KEY_SAMPLE_FRACTION = 0.01
ROW_OVERHEAD_BYTES = 48


class LookupTable:
    """A table with one row per string `key`, whose size is estimated once to choose a safe join strategy.

    A table that fits in `BROADCAST_BYTES` is broadcast. For a larger table, only the hot keys are broadcast and the
    remaining rows use a sort-merge join. In natural-language text, those rows are a small fraction with no hot keys.
    """

    def __init__(self, table: DataFrame, key: str, value_bytes: int = 16):
        self.table = table
        self.key = key
        self.row_bytes = ROW_OVERHEAD_BYTES + value_bytes
        (table_bytes,) = table.agg(
            F.sum(F.octet_length(key).cast("long") + self.row_bytes)
        ).first()
        self.is_small = (table_bytes or 0) <= BROADCAST_BYTES

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join `df` to the lookup table, leaving nulls for unmatched keys."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, "left")
        hot_keys = F.broadcast(self._hot_keys(df))
        hot_table = F.broadcast(
            hot_keys.join(
                self.table.join(hot_keys, self.key, "left_semi"), self.key, "left"
            )
        )
        flagged_df = df.join(
            hot_table.withColumn("_is_hot", F.lit(True)), self.key, "left"
        )
        is_hot_or_null = F.col("_is_hot").isNotNull() | F.col(self.key).isNull()
        cold_df = (
            flagged_df.filter(~is_hot_or_null)
            .select(df.columns)
            .join(self.table.hint("merge"), self.key, "left")
        )
        return flagged_df.filter(is_hot_or_null).drop("_is_hot").unionByName(cold_df)

    def summarise(self, documents: DataFrame, *aggregates: Column) -> DataFrame:
        """Replace each document's `terms` with aggregates over the matching lookup rows.

        A document's terms are aggregated map-side, so only one small row per document is shuffled.
        Exact duplicate rows are aggregated together into a single result, with their count in `copies`.
        """
        group_cols = [column for column in documents.columns if column != "terms"]
        source_df = documents if self.is_small else checkpoint(documents)
        occurrences = source_df.withColumn("_digest", F.xxhash64("terms")).select(
            *group_cols,
            "_digest",
            F.posexplode_outer("terms").alias("_position", self.key)
        )
        n_copies = F.count_if(F.coalesce("_position", F.lit(0)) == 0).alias("copies")
        return (
            self.attach_to(occurrences)
            .groupBy(*group_cols, "_digest")
            .agg(n_copies, *aggregates)
            .drop("_digest")
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return keys whose relative frequency in a sample is at least their row's fraction of the broadcast budget.

        The frequencies sum to at most 1, so all hot keys fit in the budget. Sampling affects only the join strategy
        used for a row, not the result.
        """
        keys = (
            df.select(self.key)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=1)
            .filter(F.col(self.key).isNotNull())
        )
        counts = checkpoint(keys.groupBy(self.key).count())
        (sample_size,) = counts.agg(F.sum("count")).first()
        budget_bytes = F.col("count") / (sample_size or 1) * BROADCAST_BYTES
        return counts.filter(
            budget_bytes >= F.octet_length(self.key) + self.row_bytes
        ).select(self.key)
