-- The number of records in each output of a full run.
SELECT 'keyword_count' AS output, count(*) AS n_records FROM keyword_count
UNION ALL SELECT 'user_word_count', count(*) FROM user_word_count
UNION ALL SELECT 'post_type_counts', count(*) FROM post_type_counts
UNION ALL SELECT 'user_post_summary', count(*) FROM user_post_summary
UNION ALL SELECT 'cohort_activity', count(*) FROM cohort_activity
UNION ALL SELECT 'top_favourited', count(*) FROM top_favourited
UNION ALL SELECT 'abovetentweets', count(*) FROM activity_buckets WHERE tweet_count > 10
UNION ALL SELECT 'belowtentweets', count(*) FROM activity_buckets WHERE tweet_count < 10
UNION ALL SELECT 'bins', count(DISTINCT location) FROM location_bins
UNION ALL SELECT 'Top5', count(*) FROM top_locations
