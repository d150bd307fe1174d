-- All four (label, prediction) cells of the vote-based stand-in predictions.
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
stand_in AS (
    SELECT CASE WHEN rating > 3 THEN 1 ELSE 0 END AS label,
        (helpful_votes + 1) / (total_votes + 2) AS score,
        CASE WHEN (helpful_votes + 1) / (total_votes + 2) > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM usable
    WHERE review_body <> '' AND helpful_votes >= 0 AND total_votes >= 0
),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT c.label, c.prediction, count(s.label) AS count
FROM cells c LEFT JOIN stand_in s ON s.label = c.label AND s.prediction = c.prediction
GROUP BY 1, 2
