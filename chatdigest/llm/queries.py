"""Queries that run each corpus operator with its production parameters, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chatdigest.functions.literals import literal
from chatdigest.llm.batches import get_tokenizer_path
from chatdigest.llm.decontamination import find_contamination
from chatdigest.llm.jaccard import near_duplicate_groups
from chatdigest.llm.language import fit_language_filters, identify_languages
from chatdigest.llm.lines import deduplicate_lines
from chatdigest.llm.packing import pack_documents
from chatdigest.llm.quality import quality_verdicts
from chatdigest.llm.secrets import (
    DETECTORS,
    EXAMPLE,
    LIVE,
    find_secrets,
    document_key_with_owner,
)
from chatdigest.llm.sharding import assign_shards
from chatdigest.llm.token_counts import count_tokens
from chatdigest.llm.urls import ALLOW, BLOCK, UrlRule, label_by_spam_words, filter_urls

WINDOW = 4096
END_ID = 2
SHARDS = 24
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a score. A quarter are ``held_out`` from training to measure accuracy."""
    documents = table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        documents, fit_language_filters(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    verdicts_df = quality_verdicts(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts_df.select(
        "document.doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, plus its original and removed line counts."""
    return deduplicate_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its containment score."""
    matches_df = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return matches_df.drop("document")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by row count, with each document's stored size, checksum, shard and slot.

    The shard key is the text's hash, so duplicates go to the same shard unless it reaches capacity.
    """
    text = coalesce("text", lit(""))
    manifest_df = table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text).alias("content"),
    )
    sharded_df = assign_shards(manifest_df, SHARDS, key="content").drop("content")
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with the URL rules, falling back to the tree model when no rule matches.

    The model is trained on URLs that match a rule or whose host contains a spam word.
    """
    pages = table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, label_by_spam_words(pages))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(table(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the positions of document chunks in 4,096-token sequences, with checksums instead of token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        WINDOW,
        END_ID,
        content=checksum,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind and status, a digest of the base spans, and all spans."""
    documents = table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in DETECTORS]
    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    kind = col("kind")
    rank = array_position(literal(kinds, "array<string>"), kind)
    span = struct("start", rank, concat_ws(":", kind, "start", "end").alias("text"))

    def concat_sorted_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["text"], ",")

    def build_count_cols(*names: str) -> list[Column]:
        return [zeroifnull(name).alias(f"n_{name}") for name in names]

    summary_df = (
        find_secrets(documents)
        .groupBy("document")
        .agg(
            *(count_if(kind == name).alias(name) for name in base_kinds),
            *(
                count_if(col("status") == status).alias(status)
                for status in (LIVE, EXAMPLE)
            ),
            concat_sorted_spans(when(kind.isin(base_kinds), span)).alias("base"),
            concat_sorted_spans(span).alias("spans"),
        )
    )
    return (
        documents.select(document_key_with_owner().alias("document"))
        .join(summary_df, "document", "left")
        .select(
            "document.doc_id",
            *build_count_cols(*base_kinds),
            sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
            coalesce("spans", lit("")).alias("spans"),
            *build_count_cols(LIVE, EXAMPLE),
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group, at a Jaccard threshold of 0.75."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training context window."""
    counts_df = count_tokens(
        table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > WINDOW)
