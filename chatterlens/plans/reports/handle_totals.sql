-- Every handle of either export, with its tweets and its profile lines.
WITH authors AS (SELECT handle, count(*) AS n FROM real_tweets GROUP BY handle),
listed AS (
    SELECT handle, count(*) AS n, string_agg(line, '' ORDER BY line_id) AS lines
    FROM real_profiles
    GROUP BY handle
)
SELECT
    handle,
    coalesce(authors.n, 0) AS tweet_count,
    coalesce(listed.n, 0) AS profile_count,
    coalesce(lines, '') AS details,
    CASE
        WHEN tweet_count < 10 THEN 'belowtentweets'
        WHEN tweet_count > 10 THEN 'abovetentweets'
        ELSE 'exactlytentweets'
    END AS bucket
FROM authors
FULL JOIN listed USING (handle)
