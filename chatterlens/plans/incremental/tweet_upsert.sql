-- Each tweet as first delivered, with its last valid favourite count.
SELECT
    tweet_id,
    first(handle ORDER BY load_date, line_id) AS handle,
    first(text ORDER BY load_date, line_id) AS text,
    first(created ORDER BY load_date, line_id) AS created,
    last(favs ORDER BY load_date, line_id) FILTER (favs IS NOT NULL) AS favs,
    count(*) AS n_copies,
    max(load_date) AS last_load
FROM real_tweets
WHERE tweet_id IS NOT NULL
GROUP BY tweet_id
