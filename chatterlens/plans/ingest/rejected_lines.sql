-- Each malformed line with the first reason that applies.
WITH judged AS (
    SELECT 'tweet_lines' AS source, line_id, raw.line, CASE
        WHEN handle = 'Handle' THEN NULL
        WHEN favs_raw IS NULL THEN 'too_few_fields'
        WHEN handle = '' THEN 'empty_handle'
        WHEN favs_raw <> '' AND favs IS NULL THEN 'bad_favs'
    END AS fault
    FROM tweet_lines AS raw
    LEFT JOIN parsed_tweets USING (line_id)
    UNION ALL
    SELECT 'profile_lines', line_id, raw.line, CASE
        WHEN handle = 'Handle' THEN NULL
        WHEN location_raw IS NULL THEN 'too_few_fields'
        WHEN handle = '' THEN 'empty_handle'
        WHEN location IS NULL THEN 'bad_escape'
    END
    FROM profile_lines AS raw
    LEFT JOIN parsed_profiles USING (line_id)
    UNION ALL
    SELECT 'post_lines', line_id, raw.line, CASE
        WHEN NOT contains(raw.line, '<row') THEN NULL
        WHEN NOT regexp_matches(raw.line, '/>[\s\v]*$') THEN 'cut_off'
        WHEN creation_date IS NOT NULL AND created IS NULL THEN 'bad_date'
    END
    FROM post_lines AS raw
    LEFT JOIN parsed_posts USING (line_id)
)
SELECT
    source,
    line_id,
    CASE WHEN line IS NULL THEN 'null_line' WHEN line = '' THEN 'blank' ELSE fault END AS reason,
    line
FROM judged
WHERE reason IS NOT NULL
