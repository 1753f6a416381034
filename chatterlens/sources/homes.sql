-- The first located line of each handle.
SELECT handle, arg_min(location, line_id) AS location, min(line_id) AS home_line_id
FROM parsed_profiles
WHERE handle <> 'Handle' AND location IS NOT NULL
GROUP BY handle
