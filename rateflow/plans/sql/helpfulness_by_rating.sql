-- Per rating among usable rows: helpful-vote frequency, helpful share of votes, inconsistent vote rows.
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
SELECT rating AS star_rating, count(*) AS reviews,
    count_if(helpful_votes >= 1) AS with_helpful_votes,
    CASE WHEN count(helpful_votes) > 0 THEN count_if(helpful_votes >= 1) / count(helpful_votes) END::DOUBLE AS helpful_share,
    avg(CASE WHEN total_votes > 0 AND helpful_votes >= 0 AND helpful_votes <= total_votes
             THEN helpful_votes / total_votes END)::DOUBLE AS mean_helpful_ratio,
    count_if(helpful_votes > total_votes) AS inconsistent_votes
FROM usable
GROUP BY 1
