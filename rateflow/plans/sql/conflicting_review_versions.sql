-- Review ids listed with at least two distinct versions.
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
, versions AS (
    SELECT review_id, count(*) AS lines, min(ingested_at) AS first_at, max(ingested_at) AS last_at
    FROM listed
    GROUP BY marketplace, customer_id, review_id, product_id, product_parent, product_title,
        product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase,
        review_headline, review_body, review_date
)
SELECT review_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(lines) AS BIGINT) AS lines,
    min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at
FROM versions
GROUP BY review_id
HAVING count(*) >= 2
