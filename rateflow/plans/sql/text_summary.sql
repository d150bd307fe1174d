-- Headline and body summaries, raw and ASCII-only, over listed rows.
WITH names AS (
    SELECT DISTINCT trim(file_name, ' ' || chr(9) || chr(13) || chr(10)) AS file_name
    FROM review_manifest
),
listed AS (
    SELECT * FROM reviews
    WHERE file_name IN (SELECT file_name FROM names WHERE file_name <> '')
),
rated AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)
        END AS rating
    FROM listed
),
usable AS (
    SELECT * FROM rated
    WHERE rating IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL
),
cleaned AS (
    SELECT review_id,
        translate(lower(regexp_replace(review_body, '[^\x00-\x7F]', '', 'g')),
                  '!"#$%&''()*+,-./:;<=>?@[\]^_{|}~', '') AS clean_review_body,
        rating AS star_rating,
        verified_purchase, product_category, helpful_votes
    FROM usable
    WHERE review_body <> ''
), 
vals AS (
    SELECT 'review_headline' AS column_name, review_headline AS v FROM listed
    UNION ALL SELECT 'review_body', review_body FROM listed
    UNION ALL SELECT 'clean_review_headline',
        CASE WHEN review_headline <> '' THEN regexp_replace(review_headline, '[^\x00-\x7F]', '', 'g') END FROM listed
    UNION ALL SELECT 'clean_review_body',
        CASE WHEN review_body <> '' THEN regexp_replace(review_body, '[^\x00-\x7F]', '', 'g') END FROM listed
),
cols AS (SELECT * FROM (VALUES ('review_headline'), ('review_body'), ('clean_review_headline'), ('clean_review_body')) t(column_name)),
stats AS (SELECT column_name, count(v) AS cnt, min(v) AS mn, max(v) AS mx FROM vals GROUP BY 1),
nums AS (
    SELECT column_name, TRY_CAST(trim(v, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) AS x
    FROM vals
    WHERE regexp_full_match(trim(v, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rk,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM nums
),
q AS (
    SELECT column_name,
        max(CASE WHEN rk = greatest(1, ceil(0.25 * n)) THEN x END) AS q1,
        max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN x END) AS median,
        max(CASE WHEN rk = greatest(1, ceil(0.75 * n)) THEN x END) AS q3
    FROM ranked GROUP BY 1
)
SELECT c.column_name, CAST(coalesce(s.cnt, 0) AS BIGINT) AS count, s.mn AS min, s.mx AS max, q.q1, q.median, q.q3
FROM cols c LEFT JOIN stats s USING (column_name) LEFT JOIN q USING (column_name)
