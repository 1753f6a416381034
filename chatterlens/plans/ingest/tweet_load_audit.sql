-- The quality of each daily load.
WITH tweets AS (
    SELECT
        line_id,
        line_id > min(line_id) OVER (PARTITION BY line) AS is_repeat,
        load_date - created::DATE AS days_late
    FROM real_tweets
)
SELECT
    load_date,
    count(*) AS n_rows,
    count(*) FILTER (line IS NULL) AS n_null,
    count(*) FILTER (split_part(line, ',', 1) = 'Handle') AS n_headers,
    count(is_repeat) AS n_tweets,
    count(*) FILTER (is_repeat) AS n_repeats,
    count(is_repeat) FILTER (days_late IS NULL) AS n_undated,
    count(*) FILTER (days_late > 0) AS n_late,
    greatest(max(days_late), 0)::INT AS max_days_late
FROM tweet_lines
LEFT JOIN tweets USING (line_id)
GROUP BY load_date
