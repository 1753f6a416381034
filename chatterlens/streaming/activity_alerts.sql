-- The days on which a handle passed ten tweets.
SELECT handle, day, list_sort(list(created))[11] AS crossed_at, count(*) AS n_tweets
FROM dated_tweets
GROUP BY ALL
HAVING count(*) > 10
