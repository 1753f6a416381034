-- The lines that come back when each file is written out and read again.
WITH files AS (
    SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_id) AS content
    FROM text_lines
    WHERE line IS NOT NULL
    GROUP BY file_name
),
split AS (
    SELECT
        file_name,
        string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n')[:-2] AS lines
    FROM files
)
SELECT file_name, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line FROM split
