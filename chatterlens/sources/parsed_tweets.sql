-- Every readable tweet line with its typed fields.
WITH split AS (
    SELECT *, string_split(line, ',') AS f, CASE WHEN len(f) >= 6 THEN f[-4:] END AS tail
    FROM tweet_lines
    WHERE line IS NOT NULL
)
SELECT
    line_id,
    load_date,
    line,
    f[1] AS handle,
    CASE WHEN len(f) >= 6 THEN array_to_string(f[2:-5], '') ELSE '' END AS text,
    CASE WHEN regexp_full_match(tail[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(tail[1], '%Y-%m-%d %H:%M:%S') END AS created,
    tail[2] AS favs_raw,
    CASE WHEN regexp_full_match(tail[2], '[+-]?\d+') THEN try_cast(tail[2] AS INT) END AS favs,
    CASE WHEN regexp_full_match(tail[3], '\d{1,18}') THEN tail[3]::BIGINT END AS tweet_id,
    CASE WHEN regexp_full_match(tail[4], '\d{1,18}') THEN tail[4]::BIGINT END AS reply_to,
    list_transform(regexp_extract_all(replace(text, '''', ''), '[A-Za-z]+'), lambda w: lower(w))
        AS words,
    len(regexp_extract_all(replace(text, '''', ''), '[0-9A-z]+')) AS n_alnum_words,
    list_transform(regexp_extract_all(text, '#(\w+)', 1), lambda h: lower(h)) AS hashtags,
    regexp_extract_all(text, '@(\w+)', 1) AS mentions
FROM split
