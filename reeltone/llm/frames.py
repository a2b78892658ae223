"""DataFrame helpers for skew-resistant joins and intermediate tables that survive executor loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.runtime import create_scratch_folder

BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 16
# Only keys with more than this fraction of all rows are salted, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 1e-5
LEAST_ROWS_PER_SALT = 100


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in shared storage. Unlike a checkpoint, this allows compression and column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint(*cols: Column | str) -> Column:
    """Hash short column values into a non-null 16-byte key. Null and empty values hash differently."""
    fields = [
        (F.col(col) if isinstance(col, str) else col).alias(str(i))
        for i, col in enumerate(cols)
    ]
    return F.unhex(F.md5(F.to_json(F.struct(*fields))))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


class KeyedTable:
    """A materialized lookup table with one row per fixed-size key. Its size is estimated once to pick a join strategy.

    `weight_col` holds the number of rows that will join to each key, and `extra_bytes` is the per-row size of strings
    and arrays. Tables up to `BROADCAST_BYTES` are broadcast. Larger tables use a shuffle join, with each hot key salted
    in proportion to its weight.
    """

    def __init__(
        self, table: DataFrame, key: str, weight_col: str, extra_bytes: Column | int = 0
    ):
        self.table = table
        self.key = key
        self.weight = weight_col
        row_bytes = F.lit(FIELD_BYTES * len(table.columns)).cast("long") + extra_bytes
        total_bytes, total_weight = table.agg(
            F.sum(row_bytes), F.sum(weight_col)
        ).first()
        self.size = total_bytes or 0
        self.rows_per_salt = max(
            LEAST_ROWS_PER_SALT, (total_weight or 0) * HOT_KEY_FRACTION
        )

    def attach(
        self, rows: DataFrame, key: Column, output_col: str, salt_by: Column
    ) -> DataFrame:
        """Left join the lookup table on `key`, adding the matching row as struct `output_col` (null if unmatched).

        `salt_by` is any deterministic value that varies within a key, such as a row ID. The salt also includes the
        source partition ID, which spreads rows with equal `salt_by` values and is stable across task retries.
        """
        if self.size > BROADCAST_BYTES:
            return self.attach_by_shuffle(rows, key, output_col, salt_by)
        return rows.join(
            F.broadcast(self._entries(output_col)),
            key == F.col(output_col)[self.key],
            "left",
        )

    def attach_by_shuffle(
        self, rows: DataFrame, key: Column, output_col: str, salt_by: Column
    ) -> DataFrame:
        """Like `attach`, but always use a salted shuffle join. Only hot keys and their salt counts are broadcast."""
        hot_col, lookup_salt_col, row_salt_col = (
            unique_column_name(rows, name) for name in ("_hot", "_salt", "_own_salt")
        )
        entry = F.col(output_col)
        n_salts = F.greatest(F.ceil(entry[self.weight] / self.rows_per_salt), F.lit(1))
        salt_info = F.struct(entry[self.key].alias("key"), n_salts.alias("ways"))
        hot_keys = (
            self._entries(output_col)
            .filter(n_salts > 1)
            .select(salt_info.alias(hot_col))
        )
        flagged_df = rows.join(F.broadcast(hot_keys), key == F.col(hot_col).key, "left")
        salt_hash = F.xxhash64(salt_by, F.spark_partition_id())
        salted_df = flagged_df.withColumn(
            row_salt_col, F.pmod(salt_hash, F.coalesce(F.col(hot_col).ways, F.lit(1)))
        )
        replicated_df = (
            self._entries(output_col)
            .withColumn(lookup_salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
            .hint("merge")
        )
        join_condition = (key == entry[self.key]) & (
            F.col(row_salt_col) == F.col(lookup_salt_col)
        )
        return salted_df.join(replicated_df, join_condition, "left").drop(
            hot_col, lookup_salt_col, row_salt_col
        )

    def _entries(self, output_col: str) -> DataFrame:
        return self.table.select(F.struct("*").alias(output_col))


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    salt_by: Column,
    **measures: Column,
) -> DataFrame:
    """Add per-group sums of `measures` as struct `output_col`. Unlike a window, no group has to fit in one task."""
    key = fingerprint(*group_cols)
    sum_exprs = [F.sum(measure).alias(field) for field, measure in measures.items()]
    totals = stored(
        rows.groupBy(key.alias("key")).agg(F.count("*").alias("n_rows"), *sum_exprs),
        "totals",
    )
    return KeyedTable(totals, "key", "n_rows").attach(rows, key, output_col, salt_by)


def build_row_flags(decisions: DataFrame, flag: Column) -> KeyedTable:
    """Build a lookup of row_key, n_rows and a fixed-size flag (column `mark`) to join back to the source table.

    `decisions` must contain the `row_key` fingerprint of every source row. Rows with a null flag are included only if
    they are duplicated, so that heavily duplicated rows are salted whether or not they are flagged.
    """
    flags_df = decisions.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.max(flag).alias("mark")
    )
    return KeyedTable(
        stored(flags_df.filter("mark IS NOT NULL OR n_rows > 1"), "marks"),
        "row_key",
        "n_rows",
    )


def drop_flagged_rows(rows: DataFrame, row_key: Column, flags: KeyedTable) -> DataFrame:
    """Drop rows that have a non-null `mark` in `flags`, preserving all input columns."""
    flag_col = unique_column_name(rows, "_marked")
    return (
        flags.attach(rows, row_key, flag_col, row_key)
        .filter(F.col(flag_col).mark.isNull())
        .drop(flag_col)
    )
