-- The words on all lines of one handle, quoted or not.
SELECT 'quillovar_wire' AS handle, sum(len(words))::BIGINT AS n_words
FROM parsed_tweets
WHERE replace(handle, '"', '') = 'quillovar_wire'
HAVING count(*) > 0
