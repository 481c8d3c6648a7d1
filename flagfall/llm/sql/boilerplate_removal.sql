WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 5 AS widespread FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT widespread), '') AS text,
           count(*) FILTER (widespread) AS removed
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, length(cleaned.text) AS n_chars,
       coalesce(removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
