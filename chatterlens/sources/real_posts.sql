-- The dump lines of any type that have a user, a text and a valid time.
SELECT *, date_trunc('month', created)::DATE AS month
FROM parsed_posts
WHERE user_id IS NOT NULL AND text IS NOT NULL AND created IS NOT NULL
