-- Area under the ROC curve with neighbouring scores merged into at most 1,000 points: those that
-- lie within the same 249th part of the positives and of the negatives.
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
grouped AS (
    SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM stand_in GROUP BY score
),
cum AS (
    SELECT score, pos, neg,
        coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
        coalesce(sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_above,
        row_number() OVER (ORDER BY score DESC) - 1 AS rnk
    FROM grouped
),
totals AS (SELECT sum(pos) AS p, sum(neg) AS n, count(*) AS d FROM grouped)
, cells AS (
    SELECT pos, neg, pos_above,
        CASE WHEN d <= 1000 THEN rnk
             ELSE floor(pos_above * 249 / p) + floor(neg_above * 249 / n) END AS first_cell,
        CASE WHEN d <= 1000 THEN rnk
             ELSE floor((pos_above + pos) * 249 / p) + floor((neg_above + neg) * 249 / n) END AS last_cell
    FROM cum, totals WHERE p > 0 AND n > 0
),
bins AS (
    SELECT sum(pos) AS pos, sum(neg) AS neg, min(pos_above) AS pos_above
    FROM cells GROUP BY first_cell, last_cell
)
SELECT CASE WHEN p > 0 AND n > 0
    THEN (SELECT sum(neg * (pos_above + pos / 2.0)) FROM bins) / (p * n) END::DOUBLE AS auc
FROM totals
