"""Jobs that run each training-data operator on a directory of tables, with the signature `job(spark, tables)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm import (
    chat,
    jaccard_join,
    lsh_forest,
    packing,
    pii,
    quality,
    style_tree,
    url_filter,
)
from reeltone.llm.frames import KeyedTable, fingerprint, stored
from reeltone.llm.pii_patterns import PII_KINDS
from reeltone.llm.tokenization import load_tokenizer
from reeltone.llm.url_filter import ALLOW, BLOCK, Rule

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 100
SMALL_TABLE_ROWS = 10_000


def read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables}/{table_name}.parquet"
    )


def read_texts(
    spark: SparkSession, tables: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning only if it is too small to otherwise use all cores."""
    df = read_table(spark, tables, table_name)
    is_small = df.offset(SMALL_TABLE_ROWS).isEmpty()
    return (
        df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
        if is_small
        else df
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page's URL using the static rules, falling back to its host's path templates.

    A page is considered bad if its path ends with the ID of a document labelled toxic or low quality.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(
        url_filter.extract_path(F.col("url")), r"/([0-9]++)[^/]*+/?$", 1
    ).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = (
        read_table(spark, tables, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(is_bad).alias("is_bad"))
    )
    lookup_df = (
        pages.groupBy(url_doc_id.alias("doc_id")).count().join(labels, "doc_id", "left")
    )
    lookup_df = stored(
        lookup_df.select(fingerprint("doc_id").alias("shown"), "count", "is_bad"),
        "labels",
    )
    labelled_df = KeyedTable(lookup_df, "shown", "count").attach(
        pages, fingerprint(url_doc_id), "label", F.col("page_id")
    )
    classified_df = url_filter.classify_urls(
        labelled_df.select("page_id", "url", "label.is_bad"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    round_trip = load_tokenizer(spark).round_trip(F.col("text"))
    return read_texts(spark, tables).select(
        "doc_id",
        F.size(round_trip.ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", round_trip.ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(round_trip.text, 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the pattern-matched spans."""
    tagger = pii.bootstrap_tagger(read_table(spark, tables, "documents"))
    detections = read_texts(spark, tables).select(
        "doc_id", pii.detect_pii(F.col("text"), tagger).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's metrics, base rule results and outlier check against its language and source."""
    output_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept distance"
    return quality.evaluate_quality(read_texts(spark, tables)).select(
        output_cols.split()
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    return pack_corpus(read_table(spark, tables, "documents")).drop("token_bytes")


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack documents using the default tokenizer, adding the CRC-32 of each chunk's `token_bytes`."""
    chunks = packing.pack_documents(
        documents, load_tokenizer(documents.sparkSession), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    doc_tokens = F.col("total_tokens").alias("doc_tokens")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        doc_tokens,
        "sequence_id",
        "offset",
        "token_bytes",
    )


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Render each conversation as training text with loss spans, once per participant."""
    rendered_df = chat.render_perspectives(read_table(spark, tables, "conversations"))
    return rendered_df.withColumn(
        "loss_spans", _format_spans(F.col("loss_spans"), "start", "end")
    )


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    pages = read_texts(spark, tables, "pages")
    return style_tree.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose ID is a multiple of `QUERY_STRIDE`."""
    embeddings = read_table(spark, tables, "embeddings")
    return lsh_forest.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.cluster_near_duplicates(read_texts(spark, tables))


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
    )
