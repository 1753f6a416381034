-- The state of each thread after all of its history.
SELECT
    post_id,
    first(user_id ORDER BY place) FILTER (type_id = '1') AS asker,
    arg_max(text, place) FILTER (type_id IN ('1', '4') AND text IS NOT NULL) AS question_text,
    arg_max(text, place) FILTER (type_id IN ('3', '6') AND text IS NOT NULL) AS tags_text,
    count(*) FILTER (type_id = '2') AS n_responses,
    count(*) FILTER (type_id IN ('4', '5', '6')) AS n_edits,
    CASE
        WHEN bool_or(type_id = '12') THEN 'deleted'
        WHEN arg_max(type_id, place) FILTER (type_id IN ('10', '11')) = '10' THEN 'closed'
        ELSE 'open'
    END AS status,
    max(created) AS last_activity
FROM thread_events
WHERE type_id IS NOT NULL
GROUP BY post_id
