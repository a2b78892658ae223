"""Helpers for writing small test tables and comparing results with DuckDB and Python's CSV parser."""

import csv
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reeltone.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

csv.field_size_limit(1 << 30)


def arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows) -> str:
    """Write every input table to `folder` as Parquet. Tables omitted from `rows` are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def parse_review_csv(content: bytes) -> tuple[list[tuple], int]:
    """Parse a review CSV file and return its valid records and the number of malformed records."""
    records = [
        r
        for r in csv.reader(
            io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
        )
        if r
    ][1:]
    valid_records = [
        (record[0] or None, record[1] or None) for record in records if len(record) == 2
    ]
    return valid_records, len(records) - len(valid_records)


def held_out_accuracy(rows) -> float:
    test_rows = [row for row in rows if row.side == "test"]
    return sum(row.predicted == row.sentiment for row in test_rows) / len(test_rows)


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
