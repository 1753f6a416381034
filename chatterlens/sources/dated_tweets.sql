-- The real tweets that have a valid time.
SELECT *, created::DATE AS day FROM real_tweets WHERE created IS NOT NULL
