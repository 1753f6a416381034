-- The questions under each tag, how many were answered, and how long those waited.
SELECT
    tag,
    count(*) AS n_questions,
    count(wait_ms) AS n_answered,
    n_answered / n_questions AS answered_share,
    median(wait_ms) AS median_wait_ms
FROM question_response_times
JOIN thread_tags USING (post_id)
GROUP BY tag
