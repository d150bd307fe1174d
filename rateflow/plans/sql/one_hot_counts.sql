-- One-hot width (largest value) and slot of helpful votes and word count.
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
counted AS (SELECT review_id, helpful_votes AS h, CAST(length(clean_review_body) - length(replace(clean_review_body, ' ', '')) + 1 AS INTEGER) AS w FROM cleaned),
kept AS (SELECT * FROM counted WHERE h IS NOT NULL AND w IS NOT NULL AND h >= 0 AND w >= 0),
widths AS (SELECT max(h) AS hw, max(w) AS ww FROM kept)
SELECT review_id,
    CAST(hw AS INTEGER) AS helpful_width, CAST(CASE WHEN h < hw THEN h END AS INTEGER) AS helpful_slot,
    CAST(ww AS INTEGER) AS word_width, CAST(CASE WHEN w < ww THEN w END AS INTEGER) AS word_slot
FROM kept, widths
