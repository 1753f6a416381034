-- The latest located profile of each handle.
SELECT
    handle, line_id, location, followers, following,
    min(load_date) OVER (PARTITION BY handle) AS first_load,
    load_date AS last_load,
    count(*) OVER (PARTITION BY handle) AS n_lines
FROM real_profiles
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY handle ORDER BY load_date DESC, line_id DESC) = 1
