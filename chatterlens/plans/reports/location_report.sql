-- The records of both outputs of the location report.
SELECT 'bins' AS output, location, piece, n_lines::BIGINT AS n_tweets, bin_text
FROM location_bin_texts
UNION ALL
SELECT 'Top5', location, 1, n_tweets, NULL FROM top_locations
