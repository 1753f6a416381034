-- The handles with more or fewer than ten tweets.
SELECT bucket, handle, details, tweet_count FROM handle_totals WHERE tweet_count <> 10
