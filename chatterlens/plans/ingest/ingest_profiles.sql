-- The typed table of profile lines.
SELECT
    line_id, handle, location_raw, location, followers, following, in_cohort,
    line_id IN (SELECT home_line_id FROM homes) AS is_home
FROM parsed_profiles
