WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), spread AS (
    SELECT content, content != '' AND count(DISTINCT [source]) >= 10 AS is_boilerplate
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
               AS text,
           count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, c.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned c USING (doc_id)
