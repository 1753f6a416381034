-- The pairs and triples of hashtags that enough tweets hold.
WITH uses AS (SELECT line_id, unnest(list_distinct(hashtags)) AS tag FROM real_tweets),
tags AS (
    SELECT *, count(*) OVER (PARTITION BY tag) / tagged AS share
    FROM uses, (SELECT count(DISTINCT line_id) AS tagged FROM uses)
),
pairs AS (
    SELECT a.line_id, a.tagged, [a.tag, b.tag] AS members, a.share * b.share AS chance
    FROM tags AS a
    JOIN tags AS b ON a.line_id = b.line_id AND a.tag < b.tag
),
triples AS (
    SELECT pairs.line_id, pairs.tagged, list_append(members, tag), chance * share
    FROM pairs
    JOIN tags ON pairs.line_id = tags.line_id AND members[2] < tag
)
SELECT
    array_to_string(members, ' ') AS hashtags,
    len(members)::INT AS size,
    count(*) AS n_tweets,
    count(*) / tagged / chance AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY members, tagged, chance
HAVING count(*) >= 3 AND count(*) * 5000 >= tagged
