-- The dated lines of each thread, identical ones once, with their place in the thread.
WITH originals AS (
    SELECT *
    FROM parsed_posts
    WHERE post_id IS NOT NULL AND created IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY line)
)
SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY created, line_id) AS place
FROM originals
