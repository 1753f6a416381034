-- The totals and averages of every configured cohort.
WITH members AS (
    SELECT DISTINCT cohort, handle
    FROM cohort_markers
    LEFT JOIN real_profiles ON marker <> '' AND contains(location_raw, marker)
    WHERE cohort IS NOT NULL
)
SELECT
    cohort,
    count(DISTINCT handle) AS n_members,
    count(DISTINCT handle) FILTER (line IS NOT NULL) AS n_users,
    count(line) AS n_tweets,
    coalesce(sum(n_alnum_words), 0)::BIGINT AS n_words,
    n_tweets // nullif(n_users, 0) AS avg_tweets,
    n_words // nullif(n_tweets, 0) AS avg_words
FROM members
LEFT JOIN real_tweets USING (handle)
GROUP BY cohort
