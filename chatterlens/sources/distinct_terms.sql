-- Each search term once; a term without a case setting is case-sensitive.
SELECT DISTINCT term, coalesce(case_sensitive, true) AS case_sensitive
FROM search_terms
WHERE term IS NOT NULL
