"""Allow or block URLs using explicit rules and a tree of path templates learned per host.

The tree is built from distinct paths with a fixed number of aggregations, regardless of path depth. No host or branch
is collected into a single task, and everything runs in the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import (
    KeyedTable,
    fingerprint,
    stored,
    unique_column_name,
    with_group_totals,
)

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and classifying path templates.

    A segment with fewer than `least_support` URLs at its depth becomes a wildcard. A branch is not merged with its
    siblings if the chi-square statistic of their labels reaches `significance`. A template is blocked if its bad URL
    rate reaches `blocked_share` after adding `smoothing` pseudo-counts at its host's rate.
    """

    least_support: int = 3
    significance: float = 10.83
    smoothing: float = 5.0
    blocked_share: float = 0.7


def extract_host(url: Column) -> Column:
    """Extract the text between the first :// and the next /, ? or #, lowercasing ASCII letters. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
    label_col: str = "is_bad",
    key_col: str = "page_id",
) -> DataFrame:
    """Add host, path, rule, verdict, template and bad_share. `label_col` is true for bad URLs and null if unknown.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, the URL's template sets the
    verdict. Null and malformed URLs get an empty host and path and are classified as one group. Without any labels,
    templates block nothing. Duplicate rows are each counted and classified. Existing columns with the output names are
    overwritten, and all others are preserved.
    """
    host = extract_host(F.col(url_col))
    path = extract_path(F.col(url_col))
    paths = pages.groupBy(
        host.alias("host"), _normalize_segments(path).alias("segments")
    ).agg(
        F.count("*").alias("n_urls"),
        F.count(label_col).alias("n_labelled"),
        F.count_if(label_col).alias("n_bad"),
    )
    templates = KeyedTable(
        _learn_templates(paths, settings), "path", "n_urls", F.octet_length("template")
    )
    lookup_col = unique_column_name(pages, "_learned")
    joined = templates.attach(
        pages,
        fingerprint(host, _normalize_segments(path)),
        lookup_col,
        F.struct(key_col, url_col),
    )

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    template_verdict = F.when(
        F.col(lookup_col).bad_share >= settings.blocked_share, BLOCK
    ).otherwise(ALLOW)
    output_cols = {
        "rule": rule.pattern,
        "verdict": F.coalesce(rule.verdict, template_verdict),
        "template": F.col(lookup_col).template,
        "bad_share": F.col(lookup_col).bad_share,
    }
    return (
        joined.withColumns({"host": host, "path": path})
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule, or null. Rules are configuration, so they compile into a single expression."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<pattern: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("pattern"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def _normalize_segments(path: Column) -> Column:
    """Split a path into segments, prepending an empty root and replacing hashes and numbers with placeholders."""
    without_hashes = F.regexp_replace(path, r"\b[0-9a-fA-F][0-9a-fA-F-]{15,}+", "{id}")
    return F.array_prepend(
        F.array_remove(
            F.split(F.regexp_replace(without_hashes, "[0-9]+", "{n}"), "/"), ""
        ),
        "",
    )


def _learn_templates(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each distinct path's template and that template's smoothed bad URL rate."""
    branches = _test_branches(_build_path_tree(paths, settings), settings)
    # Keep the full prefix of a branch that differs from its siblings. Elsewhere, keep only significant segment names.
    nodes = F.array_sort(F.collect_list(F.struct("depth", "segment", "name_differs")))
    split_depth = F.max(F.when(F.col("differs"), F.col("depth")).otherwise(0))
    template_segments = F.transform(
        nodes,
        lambda node: F.when(
            (node.depth <= split_depth) | node.name_differs, node.segment
        ).otherwise(WILDCARD),
    )
    leaves = branches.groupBy("path", "host", "n_urls", "n_labelled", "n_bad")
    leaves = stored(
        leaves.agg(F.array_join(template_segments, "/").alias("template")), "leaves"
    )

    n_labelled, n_bad = leaves.agg(F.sum("n_labelled"), F.sum("n_bad")).first()
    bad_share = F.lit((n_bad or 0) / ((n_labelled or 0) + settings.smoothing))
    for name, group_cols in (("site", ["host"]), ("alike", ["host", "template"])):
        leaves = _with_label_counts(leaves, group_cols, name)
        bad_share = (F.col(name).bad + settings.smoothing * bad_share) / (
            F.col(name).labelled + settings.smoothing
        )
    return stored(
        leaves.select("path", "n_urls", "template", bad_share.alias("bad_share")),
        "templates",
    )


def _build_path_tree(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per path and depth, with rare segments replaced by wildcards and a hash of the parent prefix."""
    nodes = paths.withColumn("path", fingerprint("host", "segments"))
    nodes = stored(
        nodes.select("*", F.posexplode("segments").alias("depth", "segment")).drop(
            "segments"
        ),
        "steps",
    )
    nodes = with_group_totals(
        nodes, ["host", "depth", "segment"], "use", F.col("path"), urls=F.col("n_urls")
    )
    is_rare = (F.col("use.urls") < settings.least_support) & (F.col("depth") > 0)
    nodes = nodes.withColumn(
        "segment", F.when(is_rare, WILDCARD).otherwise(F.col("segment"))
    ).drop("use")
    ancestors = (
        Window.partitionBy("path")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return stored(
        nodes.withColumn(
            "parent", F.bit_xor(F.xxhash64("depth", "segment")).over(ancestors)
        ),
        "tree",
    )


def _test_branches(tree: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Flag branches whose labels differ significantly from their siblings', individually or pooled by segment name.

    The pooled test is a Cochran-Mantel-Haenszel test stratified by parent. It detects /*/tag even when each language
    has too few labels on its own. A branch's excess bad label count and its variance are distributed across its paths.
    """
    tree = _with_label_counts(
        _with_label_counts(tree, ["host", "parent"], "family"),
        ["host", "parent", "segment"],
        "own",
    )
    rate = F.try_divide("family.bad", "family.labelled")
    population_correction = F.try_divide(
        F.col("family.labelled") - F.col("own.labelled"), F.col("family.labelled") - 1
    )
    variance_per_label = rate * (1 - rate) * population_correction
    tree = with_group_totals(
        tree,
        ["host", "depth", "segment"],
        "namesakes",
        F.col("path"),
        excess=F.col("n_bad") - F.col("n_labelled") * rate,
        variance=F.col("n_labelled") * variance_per_label,
    )

    def is_significant(excess: Column, variance: Column) -> Column:
        return F.coalesce(
            F.try_divide(excess**2, variance) >= settings.significance, F.lit(False)
        )

    branch = F.col("own")
    return tree.withColumns(
        {
            "differs": is_significant(
                branch.bad - branch.labelled * rate,
                branch.labelled * variance_per_label,
            ),
            "name_differs": is_significant(
                F.col("namesakes.excess"), F.col("namesakes.variance")
            ),
        }
    )


def _with_label_counts(
    df: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    return with_group_totals(
        df,
        group_cols,
        name,
        F.col("path"),
        labelled=F.col("n_labelled"),
        bad=F.col("n_bad"),
    )
