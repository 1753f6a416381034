-- The lines of each file that hold each word.
SELECT lower(run) AS word, file_name, count(*) AS n, list_sort(list(DISTINCT line_id)) AS line_ids
FROM (
    SELECT *, unnest(regexp_extract_all(replace(line, '''', ''), '[A-Za-z]+')) AS run
    FROM text_lines
)
GROUP BY ALL
