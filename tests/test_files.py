"""Tests for reading, converting, exporting and ingesting delimited files."""

import csv
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from reeltone.runtime import create_dataframe
from reeltone.sources import delimited
from reeltone.sources.filesystem import find_first_existing_path
from reeltone.sources.ingestion import ReviewLoader
from reeltone.sources.tables import read_table
from tests.made_up import as_csv
from tests.support import parse_review_csv, read_rows

DATASET_FIXTURES = ["medium_tables", "awkward_tables", "empty_tables"]
# Fragments used to generate adversarial field values for fuzz tests.
FUZZ_FRAGMENTS = [
    "a",
    "b",
    " ",
    "\t",
    ",",
    '"',
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "é",
    "#",
    "\0",
    "null",
    "\\N",
    "\ufeff",
    "\v",
]


def make_fuzz_value(rng: random.Random) -> str:
    return "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 6])))


def make_fuzz_file(rng: random.Random) -> bytes:
    def make_field() -> str:
        value = make_fuzz_value(rng)
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set(',"\r\n') or rng.random() < 0.3
            else value
        )

    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    records = [
        ",".join(make_field() for _ in range(rng.choice([1, 2, 2, 2, 3])))
        for _ in range(rng.choice([0, 3, 120]))
    ]
    body = "".join(rng.choice(line_endings) + record for record in records)
    prefix = rng.choice(["", "\ufeff"]) + rng.choice(line_endings) * rng.choice(
        [0, 0, 1, 9]
    )
    return (
        prefix + "review,sentiment" + body + rng.choice(["", *line_endings])
    ).encode()


def deliver(input_dir: Path, contents: dict[int, bytes]) -> str:
    input_dir.mkdir(exist_ok=True)
    for file_id, content in contents.items():
        (input_dir / f"file_id={file_id}.csv").write_bytes(content)
    return str(input_dir)


def parse_review_files(tables_dir: str) -> dict[int, tuple[list, int]]:
    return {
        file["file_id"]: parse_review_csv(file["content"])
        for file in read_rows(tables_dir, "review_files")
    }


@pytest.mark.parametrize("separator", [delimited.TAB, delimited.COMMA])
def test_round_trip_preserves_fuzzed_values(spark, tmp_path, separator):
    rng = random.Random(4)
    rows = [
        tuple(make_fuzz_value(rng) if rng.random() < 0.8 else None for _ in "ab")
        for _ in range(3000)
    ]
    df = create_dataframe(spark, rows, "a STRING, b STRING")
    output_dir = delimited.write_delimited(df, str(tmp_path), separator)
    spark_rows = delimited.read_delimited(
        spark, str(tmp_path), df.schema, separator
    ).collect()
    assert Counter(map(tuple, spark_rows)) == Counter(rows)

    python_row_counts = Counter()
    for path in Path(output_dir).glob("*.csv"):
        with path.open(newline="") as csv_file:
            python_row_counts.update(
                map(tuple, list(csv.reader(csv_file, delimiter=separator))[1:])
            )
    assert python_row_counts == Counter((a or "", b or "") for a, b in rows)


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = deliver(
        tmp_path / "in box",
        {1: as_csv([("first", "positive"), ("cut",)]), 2: as_csv([])},
    )
    loader = ReviewLoader(spark, str(tmp_path / "table"))
    loader.load(str(tmp_path / "missing"), input_dir)
    loader.load(input_dir)
    Path(input_dir, "late [1] 100%.csv").write_bytes(as_csv([("second", "negative")]))
    ReviewLoader(spark, str(tmp_path / "table")).load(input_dir)

    assert sorted(row.review for row in loader.reviews().collect()) == [
        "first",
        "second",
    ]
    assert list(map(tuple, loader.quarantine().collect())) == [(1, "cut")]
    assert loader.report().count() == 3


def test_load_raises_when_no_input_path_exists(spark, tmp_path):
    assert find_first_existing_path(spark, str(tmp_path), str(tmp_path.parent)) == str(
        tmp_path
    )
    with pytest.raises(FileNotFoundError, match="here.*there"):
        ReviewLoader(spark, str(tmp_path / "table")).load(
            str(tmp_path / "here"), str(tmp_path / "there")
        )


def test_schema_inference_uses_all_values(spark, tmp_path):
    columns = {
        "whole": (["-1", "", "9223372036854775807"], "bigint"),
        "too.large": (["1", "", "9223372036854775808"], "double"),
        "real": (["1", ".5", "-2e3"], "double"),
        "moment": (["2024-01-31", "2024-01-31T01:02:03.000004Z", ""], "timestamp"),
        "flag": (["true", "FALSE", ""], "boolean"),
        "no day": (["2024-02-31", "", ""], "string"),
        "suffixed": (["1d", "2f", ""], "string"),
        "clock": (["12:30", "", ""], "string"),
        "mixed": (["1", "true", "2024-01-31"], "string"),
        "blank": (["", "", ""], "string"),
    }
    lines = [columns, *zip(*(values for values, _ in columns.values()))]
    (tmp_path / "unknown.csv").write_text(
        "".join(",".join(line) + "\r\n" for line in lines)
    )
    df = delimited.read_inferred(spark, str(tmp_path))
    assert df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert df.toArrow()["moment"][1].as_py() == datetime(2024, 1, 31, 1, 2, 3, 4, UTC)
