"""Cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

1. Compute each text's shingle set digest and MinHash signature in one pass. Identical sets collapse into one node.
2. Bucket nodes by LSH band, and split large buckets into tiles of bounded size.
3. Within each tile, prune pairs as soon as their signatures show they are too unlikely to meet the threshold.
4. Fetch text only for nodes in the remaining candidate pairs, and verify those pairs with exact Jaccard similarity.
5. Emit each node's link count and one edge to its local root. Candidate pairs are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.arrays import (
    binary_array,
    flatten_texts,
    concat_ranges,
    batch_slices,
    text_batch_slices,
    rebatch_by_group,
)
from reeltone.llm.components import connected_components
from reeltone.llm.frames import (
    KeyedTable,
    fingerprint,
    build_row_flags,
    stored,
    drop_flagged_rows,
    unique_column_name,
)
from reeltone.llm.minhash import MinHash
from reeltone.llm.shingles import count_pairwise_overlaps, shingle_sets

# A tile is a pair of blocks from one bucket. These are the approximate node and shingle limits per block.
BLOCK_NODES, BLOCK_SHINGLES = 256, 1 << 20
PAIR_BATCH_SIZE = 1 << 17
TILE_KEY_COLUMNS = ("bucket", "band", "low", "high")


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching.

    Two texts are linked if their sets of `shingle_words`-word shingles have Jaccard similarity of at least `threshold`.
    There are no false positives. The false negative rate is a small multiple of `tolerance` at the threshold, and much
    lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "A shingle needs a word, the threshold must lie in (0, 1] and the tolerance in (0, 1)."
            )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `class_id` (the minimum key in its connected component) and `n_links` to other rows.

    Texts shorter than a shingle count as one shingle. Null texts and texts with no words have no links. Duplicate rows
    are linked like any other match, and a cluster's ID is null only if all its keys are. Other columns are not read.
    """
    assignments = _assign_clusters(documents, similarity, key, text)
    return assignments.select(F.col("id").alias(key), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the minimum key per cluster (see `cluster_near_duplicates`), preserving all input columns."""
    # `is_first` is null for unlinked rows. Every linked row is flagged unless it is a non-repeated cluster representative.
    row_counts = (
        _assign_clusters(documents, similarity, key, text)
        .groupBy("row_key", F.col("is_first").alias("mark"))
        .count()
    )
    duplicates = stored(row_counts.filter("NOT mark OR count > 1"), "surplus")
    row_key = _row_key(key, text)
    deduped_df = drop_flagged_rows(
        documents, row_key, KeyedTable(duplicates, "row_key", "count")
    )

    repeated_representatives = KeyedTable(duplicates.filter("mark"), "row_key", "count")
    if not repeated_representatives.size:
        return deduped_df
    flag_col = unique_column_name(documents, "_repeated")
    exact_duplicates = repeated_representatives.attach(
        documents, row_key, flag_col, row_key
    ).filter(F.col(flag_col).isNotNull())
    return deduped_df.union(exact_duplicates.dropDuplicates([flag_col]).drop(flag_col))


def _row_key(key: str, text: str) -> Column:
    return fingerprint(key, F.xxhash64(text))


def _assign_clusters(
    documents: DataFrame, similarity: SimilaritySettings, key: str, text: str
) -> DataFrame:
    minhash = MinHash.for_threshold(similarity.threshold, similarity.tolerance)
    texts = documents.select(
        F.col(key).alias("id"),
        _row_key(key, text).alias("row_key"),
        F.make_valid_utf8(text).alias("text"),
    )
    signatures = stored(_compute_signatures(texts, similarity, minhash), "sketches")
    digest_groups = signatures.filter("size > 0").groupBy("digest", "size", "signature")
    representative = F.min(
        F.struct(F.col("id").isNull().alias("is_null"), "id", "row_key")
    )
    nodes = digest_groups.agg(
        F.count("*").alias("copies"), representative.alias("first")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    candidates = stored(
        _prune_candidates(_assign_tiles(nodes, minhash), similarity, minhash),
        "contenders",
    )
    edges = stored(
        _verify_candidates(
            candidates,
            _fetch_candidate_texts(candidates, nodes, signatures, texts),
            similarity,
            minhash,
        ),
        "links",
    )
    cluster_lookup = KeyedTable(
        _build_clusters(nodes, edges),
        "digest",
        "copies",
        F.octet_length(F.to_json("first")),
    )
    return cluster_lookup.attach(
        signatures, F.col("digest"), "class", F.col("row_key")
    ).select(
        "id",
        "row_key",
        F.coalesce("class.first.id", "id").alias("class_id"),
        F.coalesce("class.n_links", F.lit(0)).alias("n_links"),
        (F.col("class.first.row_key") == F.col("row_key")).alias("is_first"),
    )


def _compute_signatures(
    texts: DataFrame, similarity: SimilaritySettings, minhash: MinHash
) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_batch_slices(batch["text"])
        ):
            doc_shingles = shingle_sets(rows["text"], similarity.shingle_words)
            signatures = minhash.signatures(doc_shingles)
            offsets = signatures.shape[1] * np.arange(len(doc_shingles) + 1)
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "row_key": rows["row_key"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in doc_shingles
                    ],
                    "size": [len(shingles) for shingles in doc_shingles],
                    "signature": binary_array(signatures.ravel(), offsets).cast(
                        pa.binary()
                    ),
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches,
        f"id {id_type}, row_key BINARY, digest BINARY, size BIGINT, signature BINARY",
    )


def _assign_tiles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Replicate each node, with its block and signature, to its tiles in every bucket that has multiple nodes."""
    banded_df = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * minhash.rows + 1, minhash.rows)
    )
    entries = banded_df.select(bucket.alias("bucket"), "band", "node", "size")
    node_cost = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_NODES))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n_nodes"), F.sum(node_cost).alias("load")
    )
    shared_buckets = KeyedTable(
        stored(buckets.filter("n_nodes > 1"), "buckets"), "bucket", "n_nodes"
    )
    # Force a shuffle join: there are about as many shared buckets as documents, so broadcasting is never worthwhile.
    entries = shared_buckets.attach_by_shuffle(
        entries, F.col("bucket"), "shared", F.col("node")
    ).filter("shared IS NOT NULL")

    n_blocks = F.least(
        F.ceil(F.col("shared.load") / BLOCK_SHINGLES), F.col("shared.n_nodes")
    )
    blocks = entries.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    low = F.least("block", "other").alias("low")
    high = F.greatest("block", "other").alias("high")
    tiles = blocks.select("bucket", "band", low, high, "block", "node")
    return tiles.join(nodes.select("node", "size", "signature").hint("merge"), "node")


def _prune_candidates(
    tiles: DataFrame, similarity: SimilaritySettings, minhash: MinHash
) -> DataFrame:
    """Keep the nodes in each tile that belong to at least one candidate pair in that tile."""
    output_schema = tiles.select(*TILE_KEY_COLUMNS, "block", "node").schema

    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, left, right in _iter_candidate_pairs(batches, similarity, minhash):
            yield rows.select(output_schema.names).take(np.union1d(left, right))

    return _repartition_by_tile(tiles).mapInArrow(prune_batches, output_schema)


def _fetch_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each candidate node to the text of its representative row."""
    candidate_nodes = nodes.join(
        candidates.select("node").distinct(), "node", "left_semi"
    )
    candidate_nodes = stored(
        candidate_nodes.select("first.row_key", "node", "copies", "size", "signature"),
        "needed",
    )
    row_keys = signatures.select("row_key").unionByName(
        candidate_nodes.select("row_key", "node"), allowMissingColumns=True
    )
    flagged_df = build_row_flags(row_keys, F.col("node")).attach(
        texts, F.col("row_key"), "wanted", F.col("row_key")
    )
    candidate_texts = flagged_df.select(
        F.col("wanted.mark").alias("node"), "text"
    ).filter("node IS NOT NULL")
    return candidate_texts.dropDuplicates(["node"]).join(
        candidate_nodes.drop("row_key"), "node"
    )


def _verify_candidates(
    candidates: DataFrame,
    candidate_texts: DataFrame,
    similarity: SimilaritySettings,
    minhash: MinHash,
) -> DataFrame:
    """Verify pairs by exact similarity, returning each node's partial link counts and local roots (minimum node IDs)."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, left, right in _iter_candidate_pairs(
            batches, similarity, minhash
        ):
            is_match = (
                _exact_similarities(
                    rows, offsets, left, right, similarity.shingle_words
                )
                >= similarity.threshold
            )
            yield _summarise_edges(rows, left[is_match], right[is_match])

    tiles = _repartition_by_tile(candidates.join(candidate_texts.hint("merge"), "node"))
    return tiles.mapInArrow(verify_batches, "node BIGINT, root BIGINT, n_links BIGINT")


def _build_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the per-row link count and cluster representative for each shingle set that has duplicates or links."""
    components = connected_components(
        edges.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    linked_nodes = (
        nodes.drop("signature")
        .join(link_counts, "node", "left")
        .filter("copies > 1 OR n_links > 0")
    )
    cluster_key = fingerprint(
        "component", F.when(F.col("component").isNull(), F.col("node"))
    )
    linked_nodes = stored(linked_nodes.withColumn("class", cluster_key), "linked")
    representatives = stored(
        linked_nodes.groupBy("class").agg(
            F.min("first").alias("first"), F.count("*").alias("n_nodes")
        ),
        "firsts",
    )
    representatives = KeyedTable(
        representatives, "class", "n_nodes", F.octet_length(F.to_json("first"))
    )
    n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
    clustered_df = representatives.attach(
        linked_nodes, F.col("class"), "whole", F.col("node")
    )
    return stored(
        clustered_df.select(
            "digest", "copies", n_links.alias("n_links"), "whole.first"
        ),
        "classes",
    )


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY_COLUMNS).sortWithinPartitions(
        *TILE_KEY_COLUMNS, "block"
    )


def _iter_candidate_pairs(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings, minhash: MinHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the rows, tile offsets and left and right indices of unpruned pairs for each batch of complete tiles."""
    for batch, batch_offsets in rebatch_by_group(batches, TILE_KEY_COLUMNS):
        for chunk in batch_slices(np.diff(batch_offsets) ** 2 // 2, PAIR_BATCH_SIZE):
            rows = batch[batch_offsets[chunk.start] : batch_offsets[chunk.stop]]
            offsets = (
                batch_offsets[chunk.start : chunk.stop + 1] - batch_offsets[chunk.start]
            )
            low, high, block, size = (
                rows[name].to_numpy() for name in ("low", "high", "block", "size")
            )
            row_idx = np.arange(len(rows))
            n_following = np.repeat(offsets[1:], np.diff(offsets)) - row_idx - 1
            left = np.repeat(row_idx, n_following)
            right = concat_ranges(row_idx + 1, n_following)
            is_in_tile = (block == low)[left] & (block == high)[right]
            size_ratio = np.minimum(size[left], size[right]) / np.maximum(
                size[left], size[right]
            )
            is_eligible = is_in_tile & (size_ratio >= similarity.threshold)
            left = left[is_eligible]
            right = right[is_eligible]
            signatures = flatten_texts(rows["signature"])[0].reshape(len(rows), -1)
            candidates = minhash.promising(
                signatures, left, right, rows["band"].to_numpy()[left]
            )
            yield rows, offsets, left[candidates], right[candidates]


def _exact_similarities(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    shingle_words: int,
) -> np.ndarray:
    size = rows["size"].to_numpy()
    overlap = np.zeros(len(left), np.int64)
    pair_offsets = np.searchsorted(left, offsets)
    for chunk in batch_slices(np.add.reduceat(size, offsets[:-1]), BLOCK_SHINGLES):
        base = offsets[chunk.start]
        doc_shingles = shingle_sets(
            rows["text"][base : offsets[chunk.stop]], shingle_words
        )
        for tile in range(chunk.start, chunk.stop):
            (start, end), pairs = offsets[tile : tile + 2], slice(
                *pair_offsets[tile : tile + 2]
            )
            overlap[pairs] = count_pairwise_overlaps(
                doc_shingles[start - base : end - base]
            )[left[pairs] - start, right[pairs] - start]
    return overlap / (size[left] + size[right] - overlap)


def _summarise_edges(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    nodes, row_to_node = np.unique(rows["node"].to_numpy(), return_inverse=True)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(
        row_to_node[src], rows["copies"].to_numpy()[dst], len(nodes)
    ).astype(np.int64)
    root = np.arange(len(nodes))
    src = row_to_node[src]
    dst = row_to_node[dst]
    while (root[src] != root[dst]).any():
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    linked_idx = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "node": nodes[linked_idx],
            "root": nodes[root[linked_idx]],
            "n_links": n_links[linked_idx],
        }
    )
