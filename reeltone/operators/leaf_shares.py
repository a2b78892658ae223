"""Predictions of pruned decision trees and forests, derived from the class counts in their leaves.

Trees grow greedily, so a tree with a lower maximum depth or a higher minimum gain is a pruned version of a larger one.
Each leaf of the larger tree therefore maps to exactly one leaf of the pruned tree.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.runtime import create_scratch_folder


class Branch(NamedTuple):
    """A tree node with its per-class training row counts, its two children (if any), and its subtree's leaf count."""

    counts: np.ndarray
    children: tuple["Branch", ...] = ()
    n_leaves: int = 1


def build_tree_with_counts(
    model: DecisionTreeClassificationModel, train_df: DataFrame
) -> Branch:
    """Rebuild the tree from its left-to-right leaf depths and return the root. The model must have a `leafCol`."""
    class_counts = [F.count_if(F.col("label") == label) for label in (0, 1)]
    # Collects one row per leaf, so the result size is bounded by the maximum depth.
    leaves = sorted(
        model.transform(train_df)
        .groupBy(model.getLeafCol())
        .agg(*class_counts)
        .collect()
    )
    depths = [
        line.index("Predict")
        for line in model.toDebugString.splitlines()
        if "Predict:" in line
    ]
    stack: list[tuple[int, Branch]] = []
    for depth, (_, *counts) in zip(depths, leaves, strict=True):
        node = Branch(np.array(counts))
        while stack and stack[-1][0] == depth:
            _, left = stack.pop()
            node = Branch(
                left.counts + node.counts, (left, node), left.n_leaves + node.n_leaves
            )
            depth -= 1
        stack.append((depth, node))
    return stack[0][1]


def pruned_leaf_probabilities(
    node: Branch, max_depth: int, min_gain: float, impurity: str
) -> Iterator[float]:
    """Yield each original leaf's positive-class probability, in order, after pruning by `max_depth` and `min_gain`."""
    if node.children and max_depth > 0:
        total_gain = _total_impurity(node, impurity) - sum(
            _total_impurity(child, impurity) for child in node.children
        )
        if max(total_gain, 0) >= min_gain * node.counts.sum():
            for child in node.children:
                yield from pruned_leaf_probabilities(
                    child, max_depth - 1, min_gain, impurity
                )
            return
    yield from [float(node.counts[1] / node.counts.sum())] * node.n_leaves


def _total_impurity(node: Branch, impurity: str) -> float:
    counts = node.counts[node.counts > 0]
    probs = counts / counts.sum()
    return counts @ (1 - probs if impurity == "gini" else -np.log2(probs))


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array column from a single string literal that Spark splits once, avoiding a literal per element."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(
        f"array<{element_type}>"
    )


def build_forest_with_counts(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[Branch]:
    """Return each tree's root with the class counts of its bootstrap sample, which only the saved model exposes."""
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    model.save(path)
    fields = (
        f"nodeData.{name}"
        for name in ("id", "impurityStats", "leftChild", "rightChild")
    )
    # Collects one row per node, so the maximum depth bounds the result. Children have higher IDs than their parents.
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", *fields)
        .toArrow()
        .sort_by([("id", "descending")])
    )
    subtrees: dict[tuple[int, int], Branch] = {}
    for tree_id, node_id, counts, *child_ids in zip(*nodes.to_pydict().values()):
        children = tuple(
            subtrees.pop((tree_id, child_id)) for child_id in child_ids if child_id >= 0
        )
        subtrees[tree_id, node_id] = Branch(
            np.array(counts), children, sum(child.n_leaves for child in children) or 1
        )
    return [subtrees[root_key] for root_key in sorted(subtrees)]


def _pruned_leaves(node: Branch, max_depth: int) -> list[Branch]:
    """Return the leaves in order after pruning to `max_depth`. Like MLlib, merge siblings with the same prediction."""
    leaves = (
        [
            leaf
            for child in node.children
            for leaf in _pruned_leaves(child, max_depth - 1)
        ]
        if max_depth
        else []
    )
    return leaves if len({leaf.counts.argmax() for leaf in leaves}) > 1 else [node]


def forest_probability(
    roots: Sequence[Branch], leaf_indices: Column, max_depth: int
) -> Column:
    """Return the positive-class probability after pruning to `max_depth`, given a row's unpruned `leaf_indices`."""
    leaves = [leaf for root in roots for leaf in _pruned_leaves(root, max_depth)]
    tree_offsets = array_literal(
        accumulate((root.n_leaves for root in roots), initial=0), "int"
    )
    pruned_ids = array_literal(
        np.repeat(np.arange(len(leaves)), [leaf.n_leaves for leaf in leaves]).tolist(),
        "int",
    )
    leaf_probs = [
        array_literal(leaf.counts[label] / leaf.counts.sum() for leaf in leaves)
        for label in (0, 1)
    ]
    return F.aggregate(
        F.transform(
            leaf_indices,
            lambda leaf_id, tree_id: pruned_ids[
                tree_offsets[tree_id] + leaf_id.cast("int")
            ],
        ),
        F.lit([0.0, 0.0]),
        lambda votes, pruned_id: F.array(
            *(votes[label] + leaf_probs[label][pruned_id] for label in (0, 1))
        ),
        lambda votes: votes[1] / (votes[0] + votes[1]),
    )
