"""Reference SQL (DuckDB dialect) for the search jobs that need no stemming.

Each constant states, over the input tables registered as views under their names,
what one job returns; tests run both and compare. They are written independently
of the Spark operators: list lambdas and window functions instead of the jobs'
aggregation pipelines.
"""

from tessera.functions.stopwords import ENGLISH_STOPWORDS

_STOPWORDS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOPWORDS) + "]"
# A token with one character four times in a row (the dialect has no backreferences).
_REPEATS = "|".join(c * 4 for c in "0123456789abcdefghijklmnopqrstuvwxyz")


def _tokens(text: str) -> str:
    return (f"list_filter(list_transform(coalesce(regexp_extract_all({text}, '[A-Za-z0-9]+'), []),"
            f" lambda t: lower(t)), lambda t: length(t) <= 20"
            f" AND length(regexp_replace(t, '[^0-9]', '', 'g')) <= 4"
            f" AND NOT regexp_matches(t, '{_REPEATS}'))")


def _content_tokens(text: str) -> str:
    return f"list_filter({_tokens(text)}, lambda t: NOT list_contains({_STOPWORDS}, t))"


_LEAD = ("list_filter(contents, lambda b: b IS NOT NULL AND b.subtype = 'paragraph')[1:5]")

CLEAN_DOCUMENT_ROWS = f"""
WITH recs AS (SELECT DISTINCT * FROM articles WHERE id IS NOT NULL),
dated AS (
  SELECT *, max(published_date) OVER (PARTITION BY id) AS top,
         count(*) OVER (PARTITION BY id) AS n_versions
  FROM recs),
winners AS (SELECT * FROM dated WHERE published_date IS NOT DISTINCT FROM top),
single AS (SELECT id FROM winners GROUP BY id HAVING count(*) = 1),
docs AS (
  SELECT w.id AS doc_id, w.title, w.published_date,
         CAST(CASE WHEN w.contents IS NULL THEN 0 ELSE len(w.contents) END AS INTEGER) AS n_blocks,
         CAST(w.n_versions AS INTEGER) AS n_versions,
         coalesce(array_to_string(list_transform({_LEAD}, lambda b: coalesce(b.content, '')), ''), '') AS body,
         CAST(coalesce(len({_LEAD}), 0) AS INTEGER) AS n_paragraphs
  FROM winners w JOIN single USING (id))
"""

# Clean documents: one per id, the latest record winning, conflicting ids left out.
CLEAN_DOCUMENTS = CLEAN_DOCUMENT_ROWS + """
SELECT doc_id, title, published_date, n_blocks, n_versions FROM docs
"""

# Each document's body: its first five paragraph blocks concatenated.
LEAD_PARAGRAPH_BODIES = CLEAN_DOCUMENT_ROWS + """
SELECT doc_id, title, body, n_paragraphs FROM docs
"""

_FIELD_TOKENS = CLEAN_DOCUMENT_ROWS + f""",
fields AS (
  SELECT doc_id, 'title' AS field, {_tokens('title')} AS toks FROM docs WHERE title IS NOT NULL
  UNION ALL
  SELECT doc_id, 'body' AS field, {_tokens('body')} AS toks FROM docs),
tokens AS (
  SELECT doc_id, field, CAST(u.pos AS INTEGER) AS pos, toks[u.pos + 1] AS token
  FROM fields, unnest(range(len(fields.toks))) AS u(pos))
"""

# Every kept token of every title and body, in order.
CORPUS_TOKENS = _FIELD_TOKENS + """
SELECT doc_id, field, pos, token FROM tokens
"""

# Tokens that are not stopwords, positions unchanged.
NON_STOPWORD_TOKENS = _FIELD_TOKENS + f"""
SELECT doc_id, field, pos, token FROM tokens WHERE NOT list_contains({_STOPWORDS}, token)
"""

_LENGTHS = CLEAN_DOCUMENT_ROWS + f""",
lengths AS (
  SELECT doc_id, title,
         CAST(len({_content_tokens('title')}) AS INTEGER) AS title_terms,
         CAST(len({_content_tokens('body')}) AS INTEGER) AS body_terms
  FROM docs)
"""

# Analysed-term counts of title and body per document.
DOCUMENT_LENGTHS = _LENGTHS + """
SELECT doc_id, title, title_terms, body_terms, CAST(title_terms + body_terms AS BIGINT) AS doc_length
FROM lengths
"""

# Document count, total length and floored mean length.
CORPUS_TOTALS = _LENGTHS + """
SELECT count(*) AS n_docs, CAST(coalesce(sum(title_terms + body_terms), 0) AS BIGINT) AS total_length,
       CAST(floor(sum(title_terms + body_terms) / count(*)) AS DOUBLE) AS avg_length
FROM lengths
"""

# Distinct raw queries with their first line, line count and first submission time.
DISTINCT_QUERIES = """
SELECT query, min(line_id) AS first_line_id, count(*) AS n_lines, min(submitted_at) AS first_submitted_at
FROM query_lines GROUP BY query
"""
