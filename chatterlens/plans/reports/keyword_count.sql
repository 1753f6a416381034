-- The tokens of the free text that contain 'the'.
SELECT 'the' AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
WHERE contains(token, 'the')
HAVING count(*) > 0
