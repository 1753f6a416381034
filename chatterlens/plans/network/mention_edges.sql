-- Who mentions whom, how often and when.
WITH edges AS (
    SELECT
        handle AS author,
        mentioned,
        count(*) AS n_tweets,
        min(created) AS first_at,
        max(created) AS last_at
    FROM (SELECT handle, created, unnest(list_distinct(mentions)) AS mentioned FROM real_tweets)
    WHERE mentioned <> handle
    GROUP BY ALL
)
SELECT
    edges.*,
    edges.mentioned IN (SELECT handle FROM real_profiles) AS has_profile,
    back.author IS NOT NULL AS mutual
FROM edges
LEFT JOIN edges AS back ON back.author = edges.mentioned AND back.mentioned = edges.author
