-- Count, mean, stddev, min, quartiles (value at rank ceil(p*n)) and max of rating and votes.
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
    SELECT 'star_rating' AS column_name, rating AS v FROM rated
    UNION ALL SELECT 'helpful_votes', CAST(helpful_votes AS DOUBLE) FROM rated
    UNION ALL SELECT 'total_votes', CAST(total_votes AS DOUBLE) FROM rated
),
cols AS (SELECT * FROM (VALUES ('star_rating'), ('helpful_votes'), ('total_votes')) t(column_name)),
stats AS (
    SELECT column_name, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS mn, max(v) AS mx
    FROM vals GROUP BY 1
),
ranked AS (
    SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS rk,
        count(*) OVER (PARTITION BY column_name) AS n
    FROM vals WHERE v IS NOT NULL
),
q AS (
    SELECT column_name,
        max(CASE WHEN rk = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
        max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN v END) AS median,
        max(CASE WHEN rk = greatest(1, ceil(0.75 * n)) THEN v END) AS q3
    FROM ranked GROUP BY 1
)
SELECT c.column_name, CAST(coalesce(s.cnt, 0) AS BIGINT) AS count, s.mean, s.stddev, s.mn AS min,
    q.q1, q.median, q.q3, s.mx AS max
FROM cols c LEFT JOIN stats s USING (column_name) LEFT JOIN q USING (column_name)
