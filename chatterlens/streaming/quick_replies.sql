-- The replies written by somebody else within an hour of their parent.
SELECT DISTINCT
    reply.tweet_id AS reply_id,
    parent.tweet_id AS parent_id,
    reply.handle AS reply_handle,
    parent.handle AS parent_handle,
    date_diff('second', parent.created, reply.created)::INT AS delay_seconds
FROM dated_tweets AS reply
JOIN dated_tweets AS parent ON reply.reply_to = parent.tweet_id AND reply.handle <> parent.handle
WHERE reply.tweet_id IS NOT NULL
    AND date_diff('second', parent.created, reply.created) BETWEEN 0 AND 3600
