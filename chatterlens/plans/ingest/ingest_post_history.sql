-- The typed table of dump rows.
SELECT line_id, row_id, post_id, type_id, user_id, creation_date, created, text
FROM parsed_posts
WHERE is_row
