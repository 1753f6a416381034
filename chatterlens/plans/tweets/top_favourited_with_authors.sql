-- The ten most favourited lines, each with its author's first profile line.
WITH authors AS (SELECT handle, arg_min(line, line_id) AS user_line FROM parsed_profiles GROUP BY 1)
SELECT
    (row_number() OVER (ORDER BY favs DESC, line_id DESC))::INT AS rank,
    line_id, handle, favs, text, user_line
FROM rankable_tweets
LEFT JOIN authors USING (handle)
QUALIFY rank <= 10
