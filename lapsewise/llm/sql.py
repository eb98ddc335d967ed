"""Brute-force reference implementations of the deduplication jobs in DuckDB SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^ \t-\r]+')"
_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _connected_components_sql(nodes_query: str) -> str:
    """Build CTEs mapping each ``node`` to a ``component_id``, given symmetric ``links(one, other)``."""
    return f"""
        reachable(node, other) AS (
            SELECT node, node FROM ({nodes_query}) AS nodes(node)
            UNION SELECT node, links.other FROM reachable JOIN links ON one = reachable.other),
        components AS (SELECT node, min(other) AS component_id FROM reachable GROUP BY 1)
    """


REPEATED_PASSAGES = f"""
    WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
               FROM texts),
    windows AS (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
                FROM placed),
    repeats AS (SELECT *, len(passage) = 20 AND row_number() OVER (
                              PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
                FROM windows),
    covered AS (SELECT *, bool_or(is_repeat) OVER (
                              PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
                FROM repeats),
    judged AS (SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows
               FROM covered)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), ''))
               AS kept_sha256,
           count(*) FILTER (goes AND NOT follows) AS n_intervals
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY 1
"""
NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS.format(_LOWERCASE_TEXT)} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n + 1 : n + 5], ' ')
                                        FOR n IN range(greatest(len(words) - 4, 1))]) AS shingle
        FROM texts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links(one, other) AS (
        SELECT a.doc_id, b.doc_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    {_connected_components_sql("SELECT doc_id FROM documents")}
    SELECT node AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = node) AS n_shingles,
           component_id, node = component_id AS kept
    FROM components
"""
NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x != 0]) > 0),
    links(one, other) AS (
        SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    {_connected_components_sql("SELECT vec_id FROM embeddings")}
    SELECT node AS vec_id, (SELECT count(*) FROM links WHERE one = node) AS n_links,
           component_id, node = component_id AS kept
    FROM components
"""
