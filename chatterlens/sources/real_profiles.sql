-- The profile lines that belong to somebody.
SELECT * FROM parsed_profiles WHERE handle NOT IN ('', 'Handle')
