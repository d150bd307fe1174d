-- Counts and metrics of the vote-based stand-in predictions.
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
c AS (
    SELECT count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
        count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
    FROM stand_in
),
m AS (
    SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
    FROM c
)
SELECT tp, fp, fn, tn, accuracy::DOUBLE AS accuracy, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM m
