-- Handles by how well their tweets and profiles match.
WITH handles AS (SELECT *, lower(trim(replace(handle, '"', ''), ' ')) AS loose FROM handle_totals)
SELECT
    CASE
        WHEN tweet_count = 0 THEN 'silent'
        WHEN profile_count = 1 THEN 'matched'
        WHEN profile_count > 1 THEN 'matched_repeatedly'
        WHEN loose IN (SELECT loose FROM handles WHERE profile_count > 0) THEN 'near_match'
        ELSE 'orphan'
    END AS status,
    count(*) AS n_handles,
    sum(tweet_count)::BIGINT AS n_tweets,
    sum(profile_count)::BIGINT AS n_profile_lines
FROM handles
GROUP BY 1
