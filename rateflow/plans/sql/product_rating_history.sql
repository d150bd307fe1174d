-- Per product and month: reviews and mean rating of current review versions, in the month and to date.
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
    SELECT product_parent, strftime(review_date, '%Y-%m') AS review_month,
        CASE WHEN regexp_full_match(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(star_rating, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)
        END AS rating
    FROM current_rows
),
months AS (
    SELECT DISTINCT product_parent, review_month FROM rated WHERE review_month IS NOT NULL AND rating IS NOT NULL
)
SELECT m.product_parent, m.review_month,
    count(*) FILTER (r.review_month = m.review_month) AS reviews,
    avg(r.rating) FILTER (r.review_month = m.review_month) AS mean_rating,
    count(*) AS reviews_to_date, avg(r.rating) AS mean_rating_to_date
FROM months m JOIN rated r
    ON r.product_parent = m.product_parent AND r.review_month <= m.review_month AND r.rating IS NOT NULL
GROUP BY ALL
