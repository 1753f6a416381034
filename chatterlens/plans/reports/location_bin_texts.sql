-- Each bin's lines run together, a thousand to a piece.
WITH cut AS (
    SELECT *, (row_number() OVER (PARTITION BY location ORDER BY line_id) + 999) // 1000 AS piece
    FROM location_bins
)
SELECT
    location,
    piece::INT AS piece,
    count(*)::INT AS n_lines,
    string_agg(':' || text, '' ORDER BY line_id) AS bin_text
FROM cut
GROUP BY ALL
