-- Per category: cleaned reviews, mean rating, share above 3.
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
)
SELECT product_category, count(*) AS reviews, avg(star_rating) AS mean_rating,
    avg(CASE WHEN star_rating > 3 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share
FROM cleaned
GROUP BY 1
