-- The authors without a profile who match one but for quotes, outer spaces and case.
WITH handles AS (SELECT *, lower(trim(replace(handle, '"', ''), ' ')) AS loose FROM handle_totals)
SELECT
    author.handle,
    author.tweet_count AS n_tweets,
    min(listed.handle) AS profile_handle,
    count(*) AS n_candidates
FROM handles AS author
JOIN handles AS listed USING (loose)
WHERE author.profile_count = 0 AND listed.profile_count > 0
GROUP BY ALL
