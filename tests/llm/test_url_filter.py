"""Tests for URL rules (checked against SQL) and for templates learned from synthetic sites with injected spam."""

import pytest
from pyspark.sql import functions as F

from reeltone.llm import jobs, jobs_sql
from reeltone.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reeltone.runtime import create_dataframe
from tests.llm.support import DATASET_FIXTURES, assert_same_rows
from tests.support import physical_plan


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_longest_matching_rule_takes_precedence(spark, request, written_plans, folder):
    data_dir = request.getfixturevalue(folder)
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_same_rows(rule_verdicts_df, jobs_sql.URL_RULE_VERDICTS, data_dir)
    assert all(
        row.verdict in (ALLOW, BLOCK) and row.template is not None
        for row in verdicts_df.collect()
    )
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*written_plans, physical_plan(verdicts_df)]
    )


def slug(number: int) -> str:
    return "".join("klmnopqrst"[int(digit)] for digit in str(number))


def test_templates_generalise_to_unlabelled_urls(spark, as_if_large):
    cases = {
        # URL pattern: (labelled URL count, is_bad label, expected template and verdict for an unlabelled URL).
        "a.test/news/{n}.html": (40, False, "/news/*", ALLOW),
        "a.test/user/{slug}/links": (30, True, "/user/*/*", BLOCK),
        "b.test/user/{slug}/links": (30, False, "/*/*/*", ALLOW),
        "b.test/shop/{slug}/links": (30, False, "/*/*/*", ALLOW),
        "c.test/one/x/{n}": (20, True, "/one/x/*", BLOCK),
        "c.test/one/y/{n}": (20, False, "/one/y/*", ALLOW),
        "c.test/two/x/{n}": (20, False, "/two/x/*", ALLOW),
        "c.test/two/y/{n}": (20, True, "/two/y/*", BLOCK),
        "once.test/{slug}": (1, True, "/*", ALLOW),
        "ruled.test/{n}": (30, True, "/*", ALLOW),
    }
    for language in ("en", "de", "fr", "es", "it", "nl"):
        cases[f"d.test/{language}/tag/{{slug}}"] = (3, True, "/*/tag/*", BLOCK)
        cases[f"d.test/{language}/post/{{slug}}"] = (5, False, "/*/post/*", ALLOW)
    rows = []
    for pattern, (count, is_bad, _, _) in cases.items():
        for label in [*[is_bad] * count, None]:
            rows.append(
                (
                    len(rows),
                    "https://" + pattern.format(n=len(rows), slug=slug(len(rows))),
                    label,
                    pattern,
                )
            )

    pages_df = create_dataframe(
        spark,
        [*rows, rows[-1]],
        "page_id INT, url STRING, is_bad BOOLEAN, _learned STRING",
    )
    classified = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS segments"),
        [Rule(ALLOW, "ruled.test")],
    ).collect()
    assert len(classified) == len(rows) + 1 and {
        row.segments for row in classified
    } == {2}
    actual = {
        row["_learned"]: (row.template, row.verdict)
        for row in classified
        if row.is_bad is None
    }
    assert actual == {pattern: expected[2:] for pattern, expected in cases.items()}
