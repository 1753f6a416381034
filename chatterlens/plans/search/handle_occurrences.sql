-- The raw tweet lines that contain each profile handle.
SELECT
    p.handle,
    count(t.line) AS n_lines,
    count(*) FILTER (t.handle = p.handle) AS n_own,
    count(DISTINCT t.handle) AS n_authors
FROM (SELECT DISTINCT handle FROM real_profiles) AS p
LEFT JOIN parsed_tweets AS t ON contains(t.line, p.handle)
GROUP BY p.handle
