"""Simple DuckDB reference implementations of the corpus queries that SQL can express."""

from string import ascii_lowercase, ascii_uppercase


def word_ngrams_sql(table: str, key: str, word_pattern: str, length: str) -> str:
    """Build SQL for each text's word n-grams (``run``) and their 1-based positions (``first``)."""
    lowercase_text = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"""
    SELECT {key}, first, length, array_to_string(words[first : first + length - 1], ' ') AS run
    FROM (
        SELECT *, unnest(range(1, len(words) - length + 2)) AS first
        FROM (
            SELECT *, {length} AS length
            FROM (SELECT {key}, regexp_extract_all({lowercase_text}, '{word_pattern}') AS words FROM {table})
        )
        WHERE length > 0
    )"""


_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_EACH_WINDOW_LENGTH = "unnest((SELECT list(DISTINCT length) FROM windows))"

BENCHMARK_CONTAMINATION = f"""
WITH windows AS ({word_ngrams_sql("benchmark", "item_id", _PLAIN_WORD, "least(len(words), 10)")}),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(found.first, found.first + length)) AS word
    FROM ({word_ngrams_sql("documents", "doc_id", _PLAIN_WORD, _EACH_WINDOW_LENGTH)}) found
    JOIN windows USING (run, length)
),
sizes AS (
    SELECT doc_id, count(*) AS n_words
    FROM ({word_ngrams_sql("documents", "doc_id", _PLAIN_WORD, "1")}) GROUP BY doc_id
)
SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run
    FROM ({word_ngrams_sql("documents", "doc_id", _SPACED_WORD, "least(len(words), 5)")})
),
sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
