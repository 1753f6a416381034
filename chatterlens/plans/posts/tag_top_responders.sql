-- The five users who respond most under each tag.
SELECT
    tag,
    (row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, user_id))::INT AS rank,
    user_id,
    count(*) AS n_responses,
    (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS tag_responses
FROM thread_tags
JOIN thread_events USING (post_id)
WHERE type_id = '2' AND user_id IS NOT NULL
GROUP BY tag, user_id
QUALIFY rank <= 5
