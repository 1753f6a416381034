-- Handles and tweets per home and bucket, with subtotals.
SELECT
    coalesce(homes.location, '*') AS location,
    coalesce(totals.bucket, '*') AS bucket,
    count(*) AS n_handles,
    count(*) FILTER (tweet_count = 0) AS n_silent,
    sum(tweet_count)::BIGINT AS n_tweets
FROM homes
JOIN handle_totals AS totals USING (handle)
GROUP BY CUBE (homes.location, totals.bucket)
HAVING count(*) > 0
