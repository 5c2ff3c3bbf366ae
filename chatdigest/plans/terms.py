"""Jobs for tokenisation, keyword extraction, trends and search over texts and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatdigest.operators import search, terms
from chatdigest.plans import sql
from chatdigest.sources.dataset import Dataset
from chatdigest.sources.scratch import create_workspace

_OCCURRENCES_SQL = f"""(
    SELECT * FROM (SELECT doc_seq, field, unnest(found) AS term, generate_subscripts(found, 1) AS place
                   FROM (SELECT doc_seq, unnest(['text', 'summary']) AS field,
                                unnest([{sql.tokens("text")}, {sql.tokens("summary")}]) AS found
                         FROM message_index))
    WHERE term NOT IN (SELECT word FROM stop_words))"""


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text and summary terms in order, as used by dashboard panels and search.

    A null field stays null, and a field with no terms becomes an empty string.
    """
    data = Dataset(spark, data_dir)
    return terms.analysed_fields(data.index(), data.stop_words())


ANALYSED_FIELDS_SQL = f"""
SELECT doc_seq,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (field = 'text'), left(text, 0)) AS text_terms,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (field = 'summary'), left(summary, 0)) AS summary_terms
FROM message_index LEFT JOIN {_OCCURRENCES_SQL} USING (doc_seq) GROUP BY doc_seq, text, summary"""


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of texts and summaries, and return it.

    :func:`chatdigest.operators.search.lookup_term` uses it to find the documents containing a term without
    tokenising them again.
    """
    data = Dataset(spark, data_dir)
    return search.write_term_postings(
        data.index(), f"{create_workspace(spark)}/terms", data.stop_words()
    )


TERM_POSTINGS_SQL = f"""
SELECT field, term, doc_seq, count(*)::INT AS occurrences, count(*) OVER (PARTITION BY field, term) AS doc_count
FROM {_OCCURRENCES_SQL} GROUP BY field, term, doc_seq"""


def search_messages(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = ("build deploy hotfix", "Invoice approval", "the CAFÉ"),
) -> DataFrame:
    """Return the top ten documents and their summaries for each free-text query, ranked by BM25.

    A document matches if its text contains any query term. Ties are broken by lowest ``doc_seq``.
    """
    data = Dataset(spark, data_dir)
    return search.search_messages(data.index(), searches, stop_words=data.stop_words())


SEARCH_RESULTS_SQL = f"""
WITH postings AS (
    SELECT *, sum(occurrences) OVER (PARTITION BY doc_seq) AS length FROM ({TERM_POSTINGS_SQL}) WHERE field = 'text'),
corpus AS (SELECT count(DISTINCT doc_seq) AS n, sum(occurrences) / n AS mean_length FROM postings),
searches AS (SELECT unnest(['build deploy hotfix', 'Invoice approval', 'the CAFÉ']) AS search),
scored AS (
    SELECT search, doc_seq,
           sum(ln(1 + ((SELECT n FROM corpus) - doc_count + 0.5) / (doc_count + 0.5)) * occurrences
               / (occurrences + 1.2 * (0.25 + 0.75 * length / (SELECT mean_length FROM corpus)))) AS score
    FROM {sql.explode_terms("searches", "search")} JOIN postings USING (term) GROUP BY search, doc_seq)
SELECT search, rank, doc_seq, score, summary
FROM {sql.top_n("scored", "round(score, 6) DESC, doc_seq", 10, "search")} JOIN message_index USING (doc_seq)"""


def chat_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five summary terms per chat, ranked by TF-IDF across chats.

    Terms that appear in every chat score zero and are excluded.
    """
    data = Dataset(spark, data_dir)
    return terms.chat_keywords(data.index(), stop_words=data.stop_words())


CHAT_KEYWORDS_SQL = f"""
WITH scored AS (
    SELECT id_chat, term, count(*) AS doc_count,
           count(*) * ln((SELECT count(DISTINCT id_chat) FROM message_index)
                         / count(*) OVER (PARTITION BY term)) AS score
    FROM {sql.explode_terms("message_index")} WHERE id_chat IS NOT NULL GROUP BY id_chat, term)
SELECT id_chat, term, rank, doc_count, score
FROM {sql.top_n("(SELECT * FROM scored WHERE score > 0)", "round(score, 6) DESC, term", 5, "id_chat")}"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten summary terms per week (Europe/Rome), ranked by week-over-week growth ratio.

    Both counts use add-one smoothing, and a term needs at least three documents, so rare terms don't dominate.
    """
    data = Dataset(spark, data_dir)
    return terms.trending_terms(data.index(), stop_words=data.stop_words())


TRENDING_TERMS_SQL = f"""
WITH counts AS (
    SELECT date_trunc('week', {sql.to_rome_time("event_ms")})::DATE AS week, term, count(*) AS doc_count
    FROM {sql.explode_terms(sql.TIMESTAMPED_DOCUMENTS)} GROUP BY ALL),
rising AS (
    SELECT this.*, coalesce(earlier.doc_count, 0) AS previous_count,
           (this.doc_count + 1) / (previous_count + 1) AS growth
    FROM counts this LEFT JOIN counts earlier ON earlier.term = this.term AND earlier.week = this.week - 7
    WHERE this.doc_count >= 3 AND growth > 1)
SELECT week, term, rank, doc_count, previous_count, growth
FROM {sql.top_n("rising", "growth DESC, doc_count DESC, term", 10, "week")}"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring summary terms for each term in the large word cloud.

    ``share`` is the fraction of the term's documents that also contain the related term.
    """
    data = Dataset(spark, data_dir)
    return terms.related_terms(data.index(), stop_words=data.stop_words())


RELATED_TERMS_SQL = f"""
WITH found AS (SELECT doc_seq, term FROM {sql.explode_terms("message_index")}),
cloud AS (SELECT term, count(*) AS doc_count FROM found GROUP BY term ORDER BY doc_count DESC, term LIMIT 200),
company AS (
    SELECT cloud.term, other.term AS related, count(*) AS together, together / doc_count AS share
    FROM cloud JOIN found USING (term) JOIN found other USING (doc_seq)
    WHERE other.term <> cloud.term GROUP BY cloud.term, other.term, doc_count)
SELECT term, related, rank, together, share FROM {sql.top_n("company", "together DESC, related", 5, "term")}"""
