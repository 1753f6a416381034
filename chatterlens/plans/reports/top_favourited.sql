-- The most favourited lines with every profile line whose handle occurs in them.
SELECT p.line_id AS profile_line_id, p.handle AS user_handle, p.line AS user_line, favs, tweet_line
FROM favourites_board
JOIN parsed_profiles AS p ON contains(tweet_line, p.handle)
