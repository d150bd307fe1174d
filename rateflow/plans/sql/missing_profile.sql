-- Missing values per column over listed rows and over usable rows.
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
flags AS (
    SELECT rating IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL AS is_usable,
        (product_title IS NULL OR lower(trim(product_title, ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS product_title,
        (product_category IS NULL OR lower(trim(product_category, ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS product_category,
        rating IS NULL AS star_rating,
        helpful_votes IS NULL AS helpful_votes,
        total_votes IS NULL AS total_votes,
        (vine IS NULL OR lower(trim(vine, ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS vine,
        (verified_purchase IS NULL OR lower(trim(verified_purchase, ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS verified_purchase,
        (review_body IS NULL OR review_body = ''
            OR lower(trim(regexp_replace(review_body, '[^\x00-\x7F]', '', 'g'), ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS clean_review_body,
        (review_headline IS NULL OR review_headline = ''
            OR lower(trim(regexp_replace(review_headline, '[^\x00-\x7F]', '', 'g'), ' ' || chr(9) || chr(13) || chr(10))) = 'nan') AS clean_review_headline,
        review_date IS NULL AS review_date
    FROM rated
),
stages AS (
    SELECT 'listed' AS stage, * FROM flags
    UNION ALL SELECT 'usable', * FROM flags WHERE is_usable
)
SELECT stage, column_name, CAST(sum(CASE WHEN missing THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM (
    UNPIVOT stages ON product_title, product_category, star_rating, helpful_votes, total_votes, vine,
        verified_purchase, clean_review_body, clean_review_headline, review_date
    INTO NAME column_name VALUE missing
)
GROUP BY 1, 2
