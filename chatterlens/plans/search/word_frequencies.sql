-- Every lower-cased token of the free text, ranked by its occurrences.
SELECT
    token,
    count(*) AS n,
    count(DISTINCT file_name) AS n_files,
    row_number() OVER (ORDER BY count(*) DESC, token) AS position
FROM (
    SELECT file_name, unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS token
    FROM text_lines
)
GROUP BY token
