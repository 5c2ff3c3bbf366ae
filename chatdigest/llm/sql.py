"""DuckDB reference implementations of the corpus queries. Each table is expected as a view of the same name."""


def _shingles_sql(
    table: str, key: str, words: str, widths: str = "SELECT 5 AS n"
) -> str:
    """Build a subquery of each row's distinct ``n``-word shingles, for every ``n`` returned by ``widths``."""
    return f"""(
        SELECT DISTINCT {key},
               unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, greatest(len(w) - n + 2, 2))]) AS shingle
        FROM (SELECT {key}, {words} AS w FROM {table}), ({widths}) WHERE len(w) > 0)"""


_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"
_WHITESPACE_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""
_ITEM_WIDTHS = "SELECT DISTINCT len(string_split(shingle, ' ')) AS n FROM items"

CONTAINED_ITEMS_SQL = f"""
WITH items AS (
    SELECT *, (count(*) OVER (PARTITION BY item_id))::INT AS item_shingles
    FROM {_shingles_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS_SQL)})
SELECT doc_id, item_id, count(*)::INT AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM {_shingles_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL, _ITEM_WIDTHS)} JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 100 * count(*) >= 75 * item_shingles"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM {_shingles_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL)}),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY ALL"""
