-- Each distinct tweet line once.
SELECT DISTINCT line, handle, text, created, favs, tweet_id FROM real_tweets
