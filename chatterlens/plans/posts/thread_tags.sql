-- The tags that each thread was last given.
WITH latest AS (
    SELECT post_id, regexp_extract_all(arg_max(text, place), '&lt;([^&]+)&gt;', 1) AS tags
    FROM thread_events
    WHERE type_id IN ('3', '6') AND text IS NOT NULL
    GROUP BY post_id
)
SELECT post_id, unnest(list_distinct(tags)) AS tag FROM latest
