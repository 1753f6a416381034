-- The handles whose bucket differs from the one that the loads before April gave.
WITH sightings AS (
    SELECT handle, load_date < DATE '2024-04-01' AS is_old, true AS is_tweet FROM real_tweets
    UNION ALL
    SELECT handle, load_date < DATE '2024-04-01', false FROM real_profiles
),
counts AS (
    SELECT
        handle,
        bool_or(is_old) AS was_known,
        count(*) FILTER (is_tweet AND is_old) AS old_count,
        count(*) FILTER (is_tweet) AS new_count,
        ['belowtentweets', 'exactlytentweets', 'abovetentweets'] AS buckets
    FROM sightings
    GROUP BY handle
)
SELECT
    handle,
    if(was_known, buckets[sign(old_count - 10) + 2], 'absent') AS old_bucket,
    buckets[sign(new_count - 10) + 2] AS new_bucket,
    old_count,
    new_count
FROM counts
WHERE old_bucket <> new_bucket
