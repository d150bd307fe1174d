-- Frequency and frequency-rank index of each category and verified-flag value.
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
pairs AS (
    SELECT 'product_category' AS column_name, product_category AS value FROM cleaned
    UNION ALL SELECT 'verified_purchase', verified_purchase FROM cleaned
),
counts AS (SELECT column_name, value, count(*) AS frequency FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, frequency,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS category_index
FROM counts
