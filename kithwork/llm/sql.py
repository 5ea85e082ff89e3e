"""DuckDB reference queries for cross-checking corpus results expressible in SQL. Not run by jobs."""


def _shingles_sql(table: str, id_col: str, tokens_expr: str) -> str:
    """Build a subquery returning each text's distinct five-word shingles and their count ``n``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {id_col}) AS n FROM (
            SELECT DISTINCT {id_col}, unnest(list_transform(
                range(1, greatest(len(w) - 3, 2)),
                lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
            FROM (SELECT {id_col}, {tokens_expr} AS w FROM {table}) WHERE len(w) > 0))"""


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_WHITESPACE_TOKENS = rf"regexp_extract_all({_ascii_lower('text')}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED {_shingles_sql("documents", "doc_id", _WHITESPACE_TOKENS)},
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id
    FROM reach LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id) GROUP BY ALL"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS v
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT)
               AS rank,
           vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    parsed AS (
        SELECT page_id,
               {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed p
    LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BENCHMARK_LEAKS = f"""
    SELECT doc_id, item_id, CAST(count(*) AS INT) AS n_shared, CAST(i.n AS INT) AS n_shingles,
           count(*) / i.n AS containment
    FROM {_shingles_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS)}
    JOIN {_shingles_sql("benchmark", "item_id", _ALPHANUMERIC_TOKENS)} i USING (shingle)
    GROUP BY doc_id, item_id, i.n HAVING 100 * count(*) >= 80 * i.n"""
