"""DuckDB SQL reference implementations of the exact corpus queries, for small corpora."""

from string import ascii_lowercase, ascii_uppercase

_NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _runs(table: str, id_col: str, word_pattern: str, ngram_size: int) -> str:
    """Build SQL that returns one row per word.

    ``place`` is the word's position and ``run`` is the n-gram of up to ``ngram_size`` words that
    starts there.
    """
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {id_col}, place, list(word) OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {id_col}, line, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (
            SELECT {id_col}, row_number() OVER () AS line,
                   regexp_extract_all({lowercase_expr}, '{word_pattern}') AS words
            FROM {table}
        )
    )"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_runs("documents", "doc_id", _NON_SPACE_PATTERN, 4)})
    WHERE len(run) = 4 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS MATERIALIZED ({_runs("documents", "doc_id", _ALPHANUMERIC_PATTERN, 10)}
), windows AS MATERIALIZED (
    SELECT DISTINCT CAST(item_id AS VARCHAR) AS item_id, run
    FROM ({_runs("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 10)})
    WHERE len(run) = 10 OR place = 1
), passages AS (
    SELECT doc_id, place, run[1:width] AS run
    FROM words JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM passages JOIN windows USING (run)
)
SELECT doc_id,
       (SELECT count(*) FROM words WHERE words.doc_id = documents.doc_id) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, place, bytes[place + 1:place + 100] AS content
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 99)) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place, true AS is_repeat FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), stops AS (
    SELECT *, lag(place + 100) OVER (PARTITION BY doc_id ORDER BY place) AS covered_to
    FROM (SELECT * FROM repeats UNION ALL SELECT doc_id, n_bytes, false FROM texts)
), gaps AS (
    SELECT doc_id, n_bytes, place, is_repeat, bytes[coalesce(covered_to, 0) + 1:place] AS kept
    FROM stops JOIN texts USING (doc_id)
    WHERE covered_to IS NULL OR covered_to < place
)
SELECT doc_id, n_bytes,
       CAST(n_bytes - sum(octet_length(kept)) AS BIGINT) AS n_removed,
       count(*) FILTER (is_repeat) AS n_spans,
       sha256(unhex(string_agg(hex(kept), '' ORDER BY place))) AS kept_sha256
FROM gaps
GROUP BY doc_id, n_bytes
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('com', '/fr/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/de/', 'block')
),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
