-- Per current, usable review: ratings by its reviewer and of its product on earlier days.
WITH names AS (
    SELECT DISTINCT trim(file_name, ' ' || chr(9) || chr(13) || chr(10)) AS file_name
    FROM review_manifest
),
listed AS (
    SELECT * FROM reviews
    WHERE file_name IN (SELECT file_name FROM names WHERE file_name <> '')
),
current_rows AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, file_name DESC) = 1
),
rated AS (
    SELECT review_id, customer_id, product_parent, review_date,
        CASE WHEN regexp_full_match(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)
        END AS rating
    FROM current_rows
    WHERE review_body <> '' AND review_date IS NOT NULL
),
kept AS (SELECT * FROM rated WHERE rating IS NOT NULL)
SELECT review_id, CASE WHEN rating > 3 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
    count(*) OVER reviewer AS reviewer_reviews, avg(rating) OVER reviewer AS reviewer_mean_rating,
    count(*) OVER product AS product_reviews, avg(rating) OVER product AS product_mean_rating
FROM kept
WINDOW
    reviewer AS (PARTITION BY customer_id ORDER BY review_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    product AS (PARTITION BY product_parent ORDER BY review_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
