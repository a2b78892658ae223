"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of each host are merged into one tree. A content node is important if its text varies across pages, and a
container if its content is important or its layout varies; both are measured by entropy. Low-importance branches are
then pruned from each page.

Entropy cannot identify comments or rotating ads as noise, and gives no signal for a single-page host. It is therefore
multiplied by a markup-based prior, which is 0 for marked boilerplate and decreases with link density.

Pages are parsed once. The tree is a table built by aggregations, and each page is joined only to the nodes of its own
layout, so no host is ever collected into a single task.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone.llm.arrays import text_batch_slices
from reeltone.llm.frames import KeyedTable, fingerprint, stored
from reeltone.llm.page_outline import (
    ARTICLE,
    FURNITURE,
    MAIN,
    Node,
    digest,
    parse_outline,
)
from reeltone.llm.url_filter import extract_host

IMPORTANCE_THRESHOLD = 0.5
# Smooth entropies with this many distinct pseudo-pages, so that two similar pages alone do not count as a template.
SMOOTHING_PAGES = 2
# Weight of content in a container's importance, applied once per distinct layout of that container.
ATTENUATION = 0.9
# A branch with at least this fraction of its page's informative text is never pruned.
SIGNIFICANT_TEXT_FRACTION = 0.25
# If no article is marked, fall back to the smallest container with the headline and this fraction of the informative text.
MAIN_CONTENT_FRACTION = 1 / 3
OUTLINE_SCHEMA = (
    "keys ARRAY<BIGINT>, styles ARRAY<BIGINT>, features ARRAY<STRUCT<key: BIGINT, value: BIGINT>>,"
    " nodes ARRAY<STRUCT<parent: INT, marking: INT, count: INT, chars: INT, link_chars: INT, has_headline: BOOLEAN>>,"
    " blocks ARRAY<STRUCT<node: INT, text: STRING>>, identity BIGINT"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's key, URL and `text`, built from the blocks whose branch importance is at least `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single space
    in page order. Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages
    with a null or malformed URL are grouped as one host. Duplicate input rows each get an output row. Duplicate pages
    within a host count as one page, even if they differ in digits or in content excluded by the markup. The exception
    is a host with no other page, where duplicates still lower the importance of top-level containers before the main
    content. No other columns are read.
    """
    outlines_df = stored(_parse_outlines(pages, key, url, html), "outlines").withColumn(
        "layout", fingerprint("keys")
    )
    layout_lookup = KeyedTable(
        _score_layouts(outlines_df, _score_site_nodes(outlines_df)),
        "layout",
        "n_pages",
        40 * F.size("entropies"),
    )
    scored_df = layout_lookup.attach(
        outlines_df, F.col("layout"), "site", F.struct("id", "address")
    )

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(nodes: pa.Array, entropies: pa.Array) -> pa.Array:
        masks = (
            _compute_keep_mask(page_nodes.as_py(), scores.as_py(), threshold)
            for page_nodes, scores in zip(nodes, entropies)
        )
        return pa.array(masks, pa.list_(pa.bool_()))

    content_blocks = F.filter("blocks", lambda block: F.col("is_kept")[block.node])
    return scored_df.withColumn(
        "is_kept", compute_keep_masks("nodes", "site.entropies")
    ).select(
        F.col("id").alias(key),
        F.col("address").alias(url),
        F.concat_ws(" ", content_blocks.text).alias("text"),
    )


def _parse_outlines(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """Parse each page into nodes and blocks, with hashes of its container layouts and digit-stripped block text."""
    input_df = pages.select(
        F.col(key).alias("id"),
        F.col(url).alias("address"),
        F.make_valid_utf8(extract_host(F.col(url))).alias("site"),
        F.coalesce(F.make_valid_utf8(html), F.lit("")).alias("html"),
    )
    outline_schema = StructType.fromDDL(OUTLINE_SCHEMA)
    row_type = pa.struct(to_arrow_schema(outline_schema))

    def parse_page(markup: str, site: str) -> tuple:
        nodes, blocks = parse_outline(markup, site)
        features = sorted(
            {
                (nodes[index].key, digest(re.sub("[0-9]+", "", text)))
                for index, text in blocks
            }
        )
        return (
            [node.key for node in nodes],
            [digest(" ".join(node.layout)) for node in nodes],
            features,
            list(map(vars, nodes)),
            blocks,
            _page_fingerprint(nodes, features),
        )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_batch_slices(batch["html"])
        ):
            parsed = pa.array(
                map(parse_page, chunk["html"].to_pylist(), chunk["site"].to_pylist()),
                row_type,
            )
            yield pa.record_batch(
                [chunk["id"], chunk["address"], *parsed.flatten()],
                ["id", "address", *outline_schema.names],
            )

    return input_df.mapInArrow(
        parse_batches,
        StructType([*input_df.select("id", "address").schema, *outline_schema]),
    )


def _page_fingerprint(nodes: list[Node], features: list[tuple[int, int]]) -> int:
    """Hash the host and the candidate main text blocks into a key shared by all duplicates of the page.

    Excludes only content that is dropped regardless of entropy: link-only nodes, boilerplate without a headline, and
    content outside an article that contains the headline.
    """
    parents = [node.parent for node in nodes]
    headlines = _subtree_sums(parents, [node.has_headline for node in nodes])
    is_content = [node.marking != FURNITURE for node in nodes]
    is_article = [node.marking == ARTICLE for node in nodes]
    allowed = _mask_by_ancestors(
        parents,
        [content or headline for content, headline in zip(is_content, headlines)],
    )
    if any(
        map(all, zip(is_article, headlines, _mask_by_ancestors(parents, is_content)))
    ):
        allowed = [
            keep and related
            for keep, related in zip(
                allowed, _mark_ancestors_and_descendants(parents, is_article)
            )
        ]
    keys = {
        node.key
        for node, keep in zip(nodes, allowed)
        if keep and node.chars > node.link_chars
    }
    return digest(
        str([feature for feature in features if feature[0] in keys]), nodes[0].key
    )


def _score_site_nodes(outlines_df: DataFrame) -> DataFrame:
    """Build the site style trees and score each node's `content` and `presentation` importance from 0 to 1.

    A block that appears on n of a node's m pages has entropy log n / log m over those pages. Content importance is 1
    minus the mean entropy of the node's distinct blocks. Presentation importance is the base-m entropy of its layouts.
    Both scores deduplicate pages by `identity`. For a node on only one distinct page, `rarity` decreases with the
    number of duplicates.
    """
    duplicate_lookup = KeyedTable(
        stored(outlines_df.groupBy("identity").count().where("count > 1"), "copies"),
        "identity",
        "count",
    )
    pages_df = duplicate_lookup.attach(
        outlines_df, F.col("identity"), "copies", F.struct("id", "address")
    )
    # Unique pages are aggregated map-side, so only the nodes of duplicate pages are shuffled for deduplication.
    unique_df = pages_df.where("copies IS NULL")
    duplicates_df = pages_df.where("copies IS NOT NULL")

    node_styles = F.inline(F.arrays_zip("keys", "styles")).alias("key", "style")
    deduped_styles_df = (
        duplicates_df.select("identity", node_styles)
        .groupBy("identity", "key")
        .agg(F.min("style"), F.count("*"))
    )
    style_groups = (
        unique_df.select(node_styles, F.lit(1).alias("n_rows"))
        .union(deduped_styles_df.drop("identity"))
        .groupBy("key", "style")
    )
    style_stats_df = (
        style_groups.agg(F.count("*").alias("count"), F.sum("n_rows").alias("n_rows"))
        .groupBy("key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("count").alias("n_pages"),
            F.count("*").alias("n_styles"),
            (
                F.ln(F.sum("count"))
                - F.sum(F.col("count") * F.ln("count")) / F.sum("count")
            ).alias("style_entropy"),
        )
    )
    deduped_features_df = (
        duplicates_df.select("identity", F.inline("features"))
        .distinct()
        .drop("identity")
    )
    block_counts_df = (
        unique_df.select(F.inline("features"))
        .union(deduped_features_df)
        .groupBy("key", "value")
        .count()
    )
    content_stats_df = block_counts_df.groupBy("key").agg(
        F.avg(F.ln("count")).alias("block_entropy")
    )
    max_entropy = F.ln(F.col("n_pages") + SMOOTHING_PAGES)
    duplicate_entropy = F.ln("n_rows") / F.ln(F.col("n_rows") + SMOOTHING_PAGES)
    nodes_df = style_stats_df.join(content_stats_df, "key", "left").select(
        "key",
        "n_rows",
        F.round(1 - F.col("block_entropy") / max_entropy, 9).alias("content"),
        F.round(
            (1 - ATTENUATION ** F.col("n_styles"))
            * F.col("style_entropy")
            / max_entropy,
            9,
        ).alias("presentation"),
        F.when(F.col("n_pages") == 1, F.round(1 - duplicate_entropy, 9))
        .otherwise(1.0)
        .alias("rarity"),
    )
    return stored(nodes_df, "style-tree")


def _score_layouts(outlines_df: DataFrame, site_nodes_df: DataFrame) -> DataFrame:
    """Collect the importance scores for each distinct page layout (list of nodes), preserving node order."""
    layouts_df = outlines_df.groupBy("layout", "keys").agg(
        F.count("*").alias("n_pages")
    )
    layout_nodes_df = layouts_df.select(
        "layout", "n_pages", F.posexplode("keys").alias("index", "key")
    )
    scored_df = KeyedTable(site_nodes_df, "key", "n_rows").attach(
        layout_nodes_df, F.col("key"), "node", F.col("layout")
    )
    entropies = F.sort_array(
        F.collect_list(
            F.struct("index", "node.content", "node.presentation", "node.rarity")
        )
    )
    return stored(
        scored_df.groupBy("layout", "n_pages").agg(entropies.alias("entropies")),
        "layouts",
    )


def _compute_keep_mask(
    nodes: list[dict], entropies: list[dict], threshold: float
) -> list[bool]:
    """Return a mask of the nodes to keep on one page, given their site-level importance scores."""
    parents = [node["parent"] for node in nodes]
    importance = [
        (
            site_scores["content"] * (1 - node["link_chars"] / node["chars"])
            if node["chars"]
            else 0.0
        )
        for node, site_scores in zip(nodes, entropies)
    ]
    if entropies[0]["rarity"] < 1:
        for index in range(_find_main_content_start(nodes)):
            importance[index] *= entropies[0]["rarity"]
    text_scores = [node["chars"] * score**2 for node, score in zip(nodes, importance)]
    is_allowed = _allowed_by_markup(nodes, text_scores)
    text_scores = _subtree_sums(
        parents, [score * allowed for score, allowed in zip(text_scores, is_allowed)]
    )

    non_link_chars = [
        (node["chars"] - node["link_chars"]) * allowed
        for node, allowed in zip(nodes, is_allowed)
    ]
    weights = _subtree_sums(parents, non_link_chars)
    weighted_sums = [0.0] * len(nodes)
    for index in reversed(range(1, len(nodes))):
        if weights[index] and not nodes[index]["chars"]:
            content_score = weighted_sums[index] / weights[index]
            importance[index] = (
                content_score + (1 - content_score) * entropies[index]["presentation"]
            )
        importance[index] *= is_allowed[index]
        weighted_sums[parents[index]] += weights[index] * importance[index]
    is_significant = [
        score > 0 and score >= SIGNIFICANT_TEXT_FRACTION * text_scores[0]
        for score in text_scores
    ]
    return _mask_by_ancestors(
        parents,
        [
            score >= threshold or significant
            for score, significant in zip(importance, is_significant)
        ],
    )


def _find_main_content_start(nodes: list[dict]) -> int:
    """Return the index of the first top-level container that looks like main content, or 0 if there is none.

    A container qualifies if it has a headline, an article, a main container or a significant fraction of the text.
    Also returns 0 if any text is outside all containers, since the main content may then be the whole page.
    """
    parents = [node["parent"] for node in nodes]
    top_level = [index for index, parent in enumerate(parents) if parent == 0]
    if any(nodes[index]["chars"] for index in top_level):
        return 0
    n_markers = _subtree_sums(
        parents,
        [node["has_headline"] or node["marking"] in (ARTICLE, MAIN) for node in nodes],
    )
    totals = _subtree_sums(
        parents, [node["chars"] - node["link_chars"] for node in nodes]
    )
    return next(
        (
            index
            for index in top_level
            if n_markers[index]
            or totals[index] >= SIGNIFICANT_TEXT_FRACTION * totals[0]
        ),
        0,
    )


def _allowed_by_markup(nodes: list[dict], text_scores: list[float]) -> list[bool]:
    """Return a mask that excludes boilerplate and anything outside the page's articles or main container, if present.

    The markup is overridden in two cases: boilerplate with the headline and most of the text is treated as a wrapper,
    and an article with neither the headline nor a significant fraction of the text is treated as a teaser.
    """
    parents = [node["parent"] for node in nodes]
    headlines, totals = _subtree_sums(
        parents, [node["has_headline"] for node in nodes]
    ), _subtree_sums(parents, text_scores)
    is_wrapper = [
        headline and total > totals[0] / 2 for headline, total in zip(headlines, totals)
    ]
    is_content = [
        node["marking"] != FURNITURE or wrapper
        for node, wrapper in zip(nodes, is_wrapper)
    ]
    allowed = _mask_by_ancestors(parents, is_content)
    totals = _subtree_sums(
        parents, [score * keep for score, keep in zip(text_scores, allowed)]
    )

    def restrict_to(marking: int) -> list[bool] | None:
        is_marked = [
            keep and node["marking"] == marking for node, keep in zip(nodes, allowed)
        ]
        marked = [index for index, flag in enumerate(is_marked) if flag]
        if not any(
            headlines[index]
            or not 0 < totals[index] < SIGNIFICANT_TEXT_FRACTION * totals[0]
            for index in marked
        ):
            return None
        return [
            keep and related
            for keep, related in zip(
                allowed, _mark_ancestors_and_descendants(parents, is_marked)
            )
        ]

    return restrict_to(ARTICLE) or _exclude_repeated_records(
        nodes, restrict_to(MAIN) or allowed, totals
    )


def _exclude_repeated_records(
    nodes: list[dict], allowed: list[bool], totals: list[float]
) -> list[bool]:
    """Exclude unmarked comments and teasers: repeated multi-block containers outside the headline's content subtree."""
    parents = [node["parent"] for node in nodes]
    content_root = next(
        (
            index
            for index, node in enumerate(nodes)
            if node["has_headline"] and allowed[index]
        ),
        0,
    )
    while content_root and (
        nodes[content_root]["chars"]
        or totals[content_root] < MAIN_CONTENT_FRACTION * totals[0]
    ):
        content_root = parents[content_root]
    if not content_root:
        return allowed
    in_main_content = _mark_ancestors_and_descendants(
        parents, [index == content_root for index in range(len(nodes))]
    )
    n_blocks = _subtree_sums(
        parents, [node["count"] if node["chars"] else 0 for node in nodes]
    )
    is_record = [
        2 <= node["count"] <= block_count / 2
        for node, block_count in zip(nodes, n_blocks)
    ]
    keep_mask = [
        keep and (in_main or not record)
        for keep, in_main, record in zip(allowed, in_main_content, is_record)
    ]
    return _mask_by_ancestors(parents, keep_mask)


def _mark_ancestors_and_descendants(
    parents: list[int], is_selected: list[bool]
) -> list[bool]:
    """Return a mask of the selected nodes, their ancestors and their descendants."""
    is_outside = _mask_by_ancestors(parents, [not selected for selected in is_selected])
    return [
        not outside or n_selected > 0
        for outside, n_selected in zip(is_outside, _subtree_sums(parents, is_selected))
    ]


def _subtree_sums(parents: list[int], values: list[float]) -> list[float]:
    sums = list(values)
    for index in reversed(range(1, len(sums))):
        sums[parents[index]] += sums[index]
    return sums


def _mask_by_ancestors(parents: list[int], flags: list[bool]) -> list[bool]:
    """Return a mask that is True where a node and all its non-root ancestors are flagged. The root is always True."""
    result = [True]
    for parent, flag in zip(parents[1:], flags[1:]):
        result.append(bool(flag) and result[parent])
    return result
