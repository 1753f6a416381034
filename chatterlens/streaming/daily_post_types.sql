-- The questions and responses of each day.
SELECT created::DATE AS day, label, count(*) AS n
FROM parsed_posts
WHERE label IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
