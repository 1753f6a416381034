-- The question and response lines of the dumps.
SELECT label, count(*) AS n FROM parsed_posts WHERE label IS NOT NULL GROUP BY label
