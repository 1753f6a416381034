-- The last value of each attribute of each dump line.
WITH found AS (
    SELECT
        line_id,
        load_date,
        regexp_extract_all(
            regexp_replace(line, '[\s\v][^\s\v="]+="" ?/>[\s\v]*$', ''),
            '[\s\v]([^\s\v="]+="[^"]*)"',
            1
        ) AS pairs
    FROM post_lines
),
listed AS (
    SELECT line_id, load_date, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM found
)
SELECT
    line_id,
    load_date,
    split_part(pair, '="', 1) AS name,
    arg_max(split_part(pair, '"', 2), place) AS value
FROM listed
GROUP BY ALL
