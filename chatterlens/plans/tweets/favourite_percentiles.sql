-- The spread of each location's favourite counts.
SELECT
    location,
    count(*) AS n_tweets,
    avg(favs) AS mean_favs,
    list_sort(list(favs))[(50 * n_tweets + 99) // 100] AS p50,
    list_sort(list(favs))[(90 * n_tweets + 99) // 100] AS p90,
    list_sort(list(favs))[(99 * n_tweets + 99) // 100] AS p99,
    max(favs) AS max_favs
FROM real_tweets
JOIN homes USING (handle)
WHERE favs IS NOT NULL
GROUP BY location
