"""Reference DuckDB SQL for the corpus queries that can be expressed in plain SQL."""

REMOVE_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), boilerplate AS (
    SELECT bare, true AS removed
    FROM (SELECT DISTINCT bare, source FROM trimmed WHERE bare <> '')
    GROUP BY bare
    HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
           count(removed) AS n_removed
    FROM trimmed LEFT JOIN boilerplate USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
