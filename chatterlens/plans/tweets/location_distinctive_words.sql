-- The five words whose use is most concentrated in each location.
WITH used AS (
    SELECT
        location,
        word,
        count(*) AS n,
        count(DISTINCT handle) AS n_handles,
        count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
    FROM (SELECT handle, unnest(words) AS word FROM real_tweets)
    JOIN homes USING (handle)
    GROUP BY location, word
)
SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY share DESC, n DESC, word))::INT AS rank,
    word, n, share
FROM used
WHERE n_handles >= 3
QUALIFY rank <= 5
