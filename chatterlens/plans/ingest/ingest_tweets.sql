-- The typed table of tweet lines.
SELECT line_id, load_date, handle, text, created, favs, tweet_id, reply_to FROM parsed_tweets
