"""Full-text search: an inverted index (the term table) and BM25 ranking."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from chatdigest.functions.text import (
    ENGLISH_STOP_WORDS,
    StopWords,
    analyze_text,
    distinct_terms,
)
from chatdigest.operators.documents import explode_terms
from chatdigest.operators.joins import salted_lookup
from chatdigest.operators.rows import top_per_group, with_column_once
from chatdigest.operators.terms import ANALYSED_FIELDS
from chatdigest.sources.scratch import materialize, scratch_scope
from chatdigest.sources.tables import read_table, write_table

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

_TERM_HASH = "term_hash"

# Each task sorts its postings in memory, where they are many times larger than the stored texts.
_POSTINGS_PER_TASK = 1_000_000

# Relative to the term table. The leading underscore hides it from readers of the postings.
_FIELD_TOTALS = "_totals/fields"


def term_postings(
    index: DataFrame,
    fields: Sequence[str] = ANALYSED_FIELDS,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Build one posting per field, term and document, with ``occurrences``, ``length`` in terms and ``doc_count``.

    The partition count scales with the postings, regardless of the index's partitioning or the session config.
    """
    values = index.unpivot("doc_seq", list(fields), "field", "value")
    # Tokenising twice is cheaper than materializing the intermediate postings.
    doc_terms = explode_terms(values, "value", stop_words)
    vocabulary = materialize(
        doc_terms.groupBy("field", "term").agg(count("*").alias("doc_count"))
    )
    min_tasks = math.ceil(
        (vocabulary.agg(F.sum("doc_count")).first()[0] or 0) / _POSTINGS_PER_TASK
    )
    num_tasks = (
        max(min_tasks, index.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )
    postings = _count_occurrences(
        values.repartition(num_tasks, "doc_seq") if num_tasks else values, stop_words
    )
    with_doc_counts = salted_lookup(
        postings,
        vocabulary,
        ["term", "field"],
        ["doc_seq"],
        size_column="doc_count",
        partitions=num_tasks,
    )
    return with_doc_counts.select(*postings.columns, "doc_count")


def write_term_postings(
    index: DataFrame, table: str, stop_words: StopWords = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Write :func:`term_postings` as a new table and return it.

    Each file is sorted by a hash of the term, which sorts far faster than the term itself, so
    :func:`lookup_term` reads only the Parquet pages that can contain its term. The lengths and each
    field's totals are stored for :func:`search_term_table`, but not returned.
    """
    with scratch_scope(index.sparkSession):
        postings = term_postings(index, stop_words=stop_words).withColumn(
            _TERM_HASH, F.hash("field", "term")
        )
        written = write_table(postings.sortWithinPartitions(_TERM_HASH), table)
    # A document's occurrences sum to its length, so documents can be counted without shuffling their IDs.
    by_length = written.groupBy("field", "length").agg(
        F.sum("occurrences").alias("terms")
    )
    totals = by_length.groupBy("field").agg(
        expr("sum(terms div length) AS documents"), expr("sum(terms) AS terms")
    )
    write_table(totals, f"{table}/{_FIELD_TOTALS}")
    return written.drop(_TERM_HASH, "length")


def lookup_term(spark: SparkSession, table: str, field: str, term: str) -> DataFrame:
    """Read the postings for one analysed term from a term table."""
    return _read_postings(spark, table, field, [term]).drop("length")


def search_messages(
    index: DataFrame,
    queries: Sequence[str],
    limit: int = 10,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return each query's top documents by the BM25 score of their text, with their summaries.

    The texts are tokenised once for all queries, keeping only their length and the occurrences of
    the query terms. Summaries are fetched for the top matches only.
    """
    query_terms, all_terms = _analyse_searches(index.sparkSession, queries, stop_words)
    texts = with_column_once(
        index, "terms", analyze_text(col("text"), stop_words)
    ).filter(size("terms") > 0)
    hits = F.filter("terms", lambda term: term.isin(all_terms)).alias("hits")
    documents = materialize(
        texts.select("doc_seq", size("terms").alias("length"), hits)
    )

    doc_count_exprs = [count_if(array_contains("hits", term)) for term in all_terms]
    num_docs, avg_length, *doc_counts = documents.agg(
        count("*"), avg("length"), *doc_count_exprs
    ).first()
    term_scores = {
        term: _bm25(
            size("hits") - size(array_remove("hits", term)),
            lit(doc_count),
            num_docs,
            avg_length or 1,
        )
        for term, doc_count in zip(all_terms, doc_counts)
    }
    scores = {
        query: sum(map(term_scores.get, terms), lit(0.0))
        for query, terms in query_terms.items()
    }
    return _top_matches(
        index,
        documents.filter(size("hits") > 0).select(
            "doc_seq", _build_scores_array(scores)
        ),
        limit,
    )


def search_term_table(
    index: DataFrame,
    table: str,
    queries: Sequence[str],
    limit: int = 10,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Search like :func:`search_messages`, using a table from :func:`write_term_postings` instead of the texts.

    Only the query terms' postings are scored. Documents that were indexed after the table was written
    aren't found, and ``index`` only supplies the summaries of the top matches.
    """
    spark = index.sparkSession
    query_terms, all_terms = _analyse_searches(spark, queries, stop_words)
    totals = read_table(
        spark, f"{table}/{_FIELD_TOTALS}", "field string, documents long, terms long"
    )
    num_docs, avg_length = totals.filter("field = 'text'").selectExpr(
        "documents", "terms / documents"
    ).first() or (0, 1)
    score = _bm25(col("occurrences"), col("doc_count"), num_docs, avg_length)
    scores = {
        query: F.sum(when(col("term").isin(terms), score))
        for query, terms in query_terms.items()
    }
    scored = (
        _read_postings(spark, table, "text", all_terms)
        .groupBy("doc_seq")
        .agg(_build_scores_array(scores))
    )
    return _top_matches(index, scored, limit)


def _read_postings(
    spark: SparkSession, table: str, field: str, terms: list[str]
) -> DataFrame:
    hash_filter = col(_TERM_HASH).isin(
        [F.hash(lit(field), lit(term)) for term in terms]
    )
    term_filter = (col("field") == field) & col("term").isin(terms)
    return spark.read.parquet(table).filter(hash_filter & term_filter).drop(_TERM_HASH)


def _analyse_searches(
    spark: SparkSession, queries: Sequence[str], stop_words: StopWords
) -> tuple[dict[str, list[str]], list[str]]:
    """Return the distinct terms of each query, and their sorted union."""
    if not queries:
        raise ValueError("Give at least one search")
    analysed = (
        spark.range(1)
        .select(*(distinct_terms(lit(query), stop_words) for query in queries))
        .first()
    )
    return dict(zip(queries, analysed)), sorted(
        {term for terms in analysed for term in terms}
    )


def _bm25(
    term_freq: Column, doc_freq: Column, num_docs: int, avg_length: float
) -> Column:
    """Return one term's contribution to a document's BM25 score. Requires a ``length`` column."""
    idf = log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_length)
    return idf * term_freq / (term_freq + saturation)


def _build_scores_array(scores: Mapping[str, Column]) -> Column:
    structs = (
        struct(lit(query).alias("search"), score.alias("score"))
        for query, score in scores.items()
    )
    return array(*structs).alias("scores")


def _top_matches(index: DataFrame, scored: DataFrame, limit: int) -> DataFrame:
    """Return each query's top documents by their ``scores``, with their summaries."""
    matches = scored.select("doc_seq", inline("scores")).filter(col("score") > 0)
    ranked = materialize(
        top_per_group(
            matches, ["search"], [F.round("score", 6).desc(), "doc_seq"], limit
        )
    )

    # Collect at most ``limit`` IDs per query. Unlike join keys, an IN filter is pushed down to the scan.
    top_doc_ids = [row.doc_seq for row in ranked.select("doc_seq").collect()]
    results = index.filter(col("doc_seq").isin(top_doc_ids)).join(ranked, "doc_seq")
    return results.select("search", "rank", "doc_seq", "score", "summary")


def _count_occurrences(values: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count each term's occurrences per value, using run lengths in the sorted tokens to avoid a shuffle."""
    tokenised = with_column_once(
        values, "tokens", sort_array(analyze_text(col("value"), stop_words))
    )
    exploded = tokenised.select(
        "field", "doc_seq", "tokens", posexplode("tokens").alias("place", "term")
    )
    term, position = col("term"), col("place")
    run_ends = exploded.filter(~term.eqNullSafe(get("tokens", position + 1)))
    is_repeated = term == get("tokens", position - 1)
    run_length = when(
        is_repeated, position + 2 - array_position("tokens", term)
    ).otherwise(1)
    counts = run_length.cast("int").alias("occurrences"), size("tokens").alias("length")
    return run_ends.select("field", "term", "doc_seq", *counts)
