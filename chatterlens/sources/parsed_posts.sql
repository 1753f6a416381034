-- Every readable dump line with its typed attributes and its clean text. An entity that cannot
-- give a letter or an apostrophe is decoded straight to the space that it would become.
WITH named AS (
    SELECT
        line_id,
        any_value(value) FILTER (name = 'Id') AS raw_row_id,
        any_value(value) FILTER (name = 'PostId') AS raw_post_id,
        any_value(value) FILTER (name = 'PostHistoryTypeId') AS type_id,
        any_value(value) FILTER (name = 'UserId') AS user_id,
        any_value(value) FILTER (name = 'CreationDate') AS creation_date,
        any_value(value) FILTER (name = 'Text') AS text
    FROM post_attributes
    GROUP BY line_id
),
decoded AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(
                lower(replace(text, chr(304), 'i' || chr(775))), '[^&]+|&#?[0-9a-z]+;|&'
            ),
            lambda p: {
                'piece': p,
                'code': CASE
                    WHEN regexp_full_match(p, '&#\d+;') THEN try_cast(p[3:-2] AS INT)
                    WHEN regexp_full_match(p, '&#x[0-9a-f]+;') THEN try_cast('0' || p[3:-2] AS INT)
                END
            }
        ) AS pieces,
        list_transform(pieces, lambda p: CASE
            WHEN p.code BETWEEN 32 AND 126 THEN chr(p.code)
            WHEN p.code <= 65535 OR list_contains(entities, p.piece) THEN ' '
            ELSE p.piece
        END) AS plain
    FROM html_entities, named
)
SELECT
    line_id,
    load_date,
    line,
    coalesce(raw_row_id, raw_post_id, type_id, user_id, creation_date, text) IS NOT NULL AS is_row,
    CASE WHEN regexp_full_match(raw_row_id, '\d{1,18}') THEN raw_row_id::BIGINT END AS row_id,
    CASE WHEN regexp_full_match(raw_post_id, '\d{1,18}') THEN raw_post_id::BIGINT END AS post_id,
    type_id,
    CASE type_id WHEN '1' THEN 'Question' WHEN '2' THEN 'Response' END AS label,
    user_id,
    creation_date,
    CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}')
        THEN try_strptime(rpad(creation_date, 23, '0'), '%Y-%m-%dT%H:%M:%S.%g') END AS created,
    text,
    CASE WHEN text IS NOT NULL THEN regexp_replace(
        replace(coalesce(array_to_string(plain, ''), ''), '''', ''), '[^A-Za-z]', ' ', 'g'
    ) END AS clean_text,
    len(clean_text)::INT AS length
FROM post_lines
LEFT JOIN decoded USING (line_id)
WHERE line IS NOT NULL
