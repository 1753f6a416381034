-- How full, varied and long each attribute is.
SELECT
    name AS attribute,
    count(*) AS n_lines,
    count(*) FILTER (value = '') AS n_empty,
    count(DISTINCT value) AS n_values,
    max(len(value))::INT AS max_length,
    min(load_date) AS first_load
FROM post_attributes
GROUP BY name
