-- The wait from each thread's first question to the first response from someone else.
WITH questions AS (
    SELECT post_id, first(user_id ORDER BY place) AS asker, min(created) AS asked_at
    FROM thread_events
    WHERE type_id = '1'
    GROUP BY post_id
)
SELECT
    q.post_id,
    asker,
    asked_at,
    count(place) AS n_responses,
    first(user_id ORDER BY place) AS first_responder,
    epoch_ms(min(created)) - epoch_ms(asked_at) AS wait_ms
FROM questions AS q
LEFT JOIN thread_events AS r
    ON r.post_id = q.post_id
    AND type_id = '2'
    AND created >= asked_at
    AND (user_id = asker) IS NOT TRUE
GROUP BY q.post_id, asker, asked_at
