-- Per reviewer: mean rating and share above 3, beside the figures of all rows and of all other reviewers.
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
    SELECT review_id, customer_id,
        translate(lower(regexp_replace(review_body, '[^\x00-\x7F]', '', 'g')),
                  '!"#$%&''()*+,-./:;<=>?@[\]^_{|}~', '') AS clean_review_body,
        rating AS star_rating,
        verified_purchase, product_category, helpful_votes
    FROM usable
    WHERE review_body <> ''
),
overall AS (
    SELECT count(*) AS n, avg(star_rating) AS mean_rating, count(*) FILTER (star_rating > 3) AS positive
    FROM cleaned
)
SELECT customer_id, count(*) AS reviews, avg(star_rating) AS mean_rating,
    count(*) FILTER (star_rating > 3) / count(*) AS positive_share,
    any_value(overall.mean_rating) AS overall_mean_rating,
    any_value(overall.positive / overall.n) AS overall_positive_share,
    (any_value(overall.positive) - count(*) FILTER (star_rating > 3))
        / nullif(any_value(overall.n) - count(*), 0) AS positive_share_without
FROM cleaned, overall
GROUP BY 1
