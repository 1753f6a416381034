-- One version per change of a handle's location.
WITH stated AS (
    SELECT handle, load_date, arg_max(location, line_id) AS location
    FROM real_profiles
    WHERE location IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT *
    FROM stated
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY handle ORDER BY load_date)
)
SELECT
    handle,
    (row_number() OVER by_date)::INT AS version,
    location,
    load_date AS valid_from,
    lead(load_date) OVER by_date AS valid_to
FROM moves
WINDOW by_date AS (PARTITION BY handle ORDER BY load_date)
