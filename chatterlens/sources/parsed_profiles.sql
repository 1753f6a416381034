-- Every readable profile line with its typed fields. An escape that cannot give a letter or a
-- quote is decoded straight to the space that it would become.
WITH split AS (
    SELECT
        *,
        string_split(line, ',') AS f,
        CASE WHEN len(f) >= 4 THEN f[-4:] END AS tail,
        tail[1] || tail[2] AS location_raw,
        regexp_extract_all(
            location_raw,
            '(?s)\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})|\\u.{0,4}|\\.?|[^\\]+'
        ) AS pieces,
        list_transform(pieces, lambda p: CASE
            WHEN p[1] <> '\' THEN p
            WHEN p IN ('\b', '\t', '\n', '\f', '\r') THEN ' '
            WHEN p[2] <> 'u' THEN p[2]
            WHEN len(p) < 6 THEN ''
            WHEN regexp_full_match(p, '\\u00[2-7][[:xdigit:]]') THEN chr(('0x' || p[3:])::INT)
            WHEN regexp_matches(p, '^\\u[[:xdigit:]]{4}') THEN ' '
        END) AS decoded,
        regexp_replace(
            replace(coalesce(array_to_string(decoded, ''), ''), '"', ''), '[^A-Za-z]', ' ', 'g'
        ) AS letters
    FROM profile_lines
    WHERE line IS NOT NULL
)
SELECT
    line_id,
    load_date,
    line,
    f[1] AS handle,
    location_raw,
    CASE WHEN list_count(decoded) = len(decoded) THEN replace(trim(letters), ' ', '_') END
        AS location,
    CASE WHEN regexp_full_match(tail[3], '[+-]?\d+') THEN try_cast(tail[3] AS INT) END AS followers,
    CASE WHEN regexp_full_match(tail[4], '[+-]?\d+') THEN try_cast(tail[4] AS INT) END AS following,
    contains(line, 'GA') OR contains(line, 'Georgia') AS in_cohort
FROM split
