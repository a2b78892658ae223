"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.llm.frames import KeyedTable, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` connected to at least one other node.

    `edges` must be a materialized table with integer endpoints `a` and `b`. Each round relabels every node with the
    minimum hash of itself and its neighbours. This shrinks every component, even a long chain, by a constant factor, so
    the number of rounds is logarithmic in the size of the largest component. Hashing a single 64-bit integer is a
    permutation, so labels never collide across components.
    """
    round_mappings = []
    edges = edges.filter("a != b")
    while not edges.isEmpty():
        min_hash = F.least(F.xxhash64("a"), F.xxhash64("b"))
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash.alias("name")
        )
        mapping = stored(
            endpoints.groupBy("node").agg(
                F.min("name").alias("name"), F.count("*").alias("degree")
            ),
            "names",
        )
        round_mappings.append(mapping)
        lookup = KeyedTable(mapping, "node", "degree")
        relabelled_df = lookup.attach(
            lookup.attach(edges, F.col("a"), "one", F.col("b")),
            F.col("b"),
            "other",
            F.col("a"),
        )
        endpoints = ("one.name", "other.name")
        edges = relabelled_df.select(
            F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
        ).filter("a != b")
        edges = stored(edges.distinct(), "edges")

    labels = edges.selectExpr("a AS node", "struct(0 AS round, b AS name) AS component")
    for round_idx, mapping in reversed(list(enumerate(round_mappings))):
        component = F.struct(F.lit(round_idx).alias("round"), "name")
        if round_idx + 1 < len(round_mappings):
            member_counts = mapping.groupBy(F.col("name").alias("node")).count()
            next_round_labels = KeyedTable(
                stored(labels.join(member_counts, "node"), "labels"), "node", "count"
            )
            mapping = next_round_labels.attach(
                mapping, F.col("name"), "later", F.col("node")
            )
            component = F.coalesce("later.component", component)
        labels = mapping.select("node", component.alias("component"))
    return labels
