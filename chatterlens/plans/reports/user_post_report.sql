-- The per-user summary as numbered sentences.
SELECT
    row_number() OVER (ORDER BY user_id) AS position,
    user_id,
    'User ' || user_id || chr(9) || ' has posted ' || n_posts || ' times'
        || ', first post : ' || strftime(first_post, '%a %b %d %H:%M:%S UTC %Y')
        || ', last post :  ' || strftime(last_post, '%a %b %d %H:%M:%S UTC %Y')
        || ', average length : ' || avg_length AS report_line
FROM user_post_summary
