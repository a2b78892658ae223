"""Synthetic tables for the training-data operators, and helpers to compare their results with DuckDB."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reeltone.llm.jobs import SCHEMAS
from reeltone.runtime import create_dataframe
from tests.support import ARROW_TYPES

DATASET_FIXTURES = ["medium_tables", "odd_corpus", "empty_corpus"]
SYLLABLES = "ka lo mi ren tu sha vel or an di po ne ust ith".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_bytes, "<u4").tolist()


def documents_table(spark, texts, lang="en", source="web"):
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, SCHEMAS["documents"])


def write_corpus(folder: Path, **rows) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `rows` are written empty."""
    arrow_types = ARROW_TYPES | {"INT": pa.int32()}
    for table_name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, arrow_types[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def assert_same_rows(result_df, sql: str, tables_dir: str) -> None:
    """Assert that `result_df` matches the DuckDB result of `sql` on the query's columns, ignoring row order."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        relation = connection.sql(sql)
        columns = relation.columns
        expected = Counter(relation.fetchall())
    actual = Counter(map(tuple, result_df.select(columns).collect()))
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build rows with nulls, empty and very long values, ties and duplicates.

    All names, addresses, numbers and chats are synthetic.
    """
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "one",
            "two words",
            "two  words\n",
            "a " * 40,
            "same line\n" * 30,
        ),
        *(
            prose(1),
            prose(1),
            prose(1) + " tail",
            prose(2, 8_000),
            "x" * 20_000,
            "7" * 6_000,
            "中文😀 é\u00a0\x1c\0",
        ),
        "it's <|endoftext|> we'll  see\r\n\n  'S ''s",
        prose(3)
        + " ann@example.org 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-2030 "
        + prose(4),
        *(prose(seed) for seed in range(10, 70)),
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.COM/en/1",
        "http://example.com/en/2?x",
        "ftp://a.net/es/3#y",
    ]
    urls += [
        "http://com",
        "http://xcom/",
        "http://İ.example.net/fr/",
        "://?/en/",
        "a://b.net/" + "deep/" * 500,
    ]
    html_docs = [
        None,
        "",
        "plain",
        "<p>a<p>b",
        "<![x[ <",
        "<div>" * 3000 + "deep",
        "<article>" + f"<p>{prose(5)}" * 300,
    ]
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Hi"),
        (1, 1, "ann", "Hi"),
        (1, 1, "bo b", "Yo <|im_end|>"),
    ]
    turns += [
        (1, None, "ann", None),
        (1, 2, None, "?"),
        (1, 700, "cy", "é😀"),
        (2, 0, "system", ""),
        (3, -1, "ann", ""),
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [None, 1.0],
        [1.0, 1.0],
        [1.0, 1.0],
    ]
    return {
        "documents": [
            (n, text, ["en", None][n % 2], ["web", None, ""][n % 3], None)
            for n, text in enumerate(texts)
        ],
        "labels": [(1, 0, None), (2, None, None), (3, 1, 1)],
        "pages": [
            (n, url, html_docs[n % len(html_docs)]) for n, url in enumerate(urls)
        ],
        "conversations": turns,
        "embeddings": [
            (50 * n, vector)
            for n, vector in enumerate([*vectors, [2.0, 1.0], [1.0, 2.0, 3.0]])
        ],
    }
