-- The clean text of every dump line that has a text.
SELECT line_id, clean_text, length, len(regexp_extract_all(clean_text, '[A-Za-z]+'))::INT AS n_words
FROM parsed_posts
WHERE text IS NOT NULL
