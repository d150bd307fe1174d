-- Pearson correlations of rating, helpful votes and word count over complete cleaned rows.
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
complete AS (
    SELECT star_rating AS a, CAST(helpful_votes AS DOUBLE) AS b,
        CAST(length(clean_review_body) - length(replace(clean_review_body, ' ', '')) + 1 AS DOUBLE) AS c
    FROM cleaned
    WHERE star_rating IS NOT NULL AND helpful_votes IS NOT NULL
),
m AS (
    SELECT count(*) AS n, stddev_samp(a) AS sa, stddev_samp(b) AS sb, stddev_samp(c) AS sc,
        covar_samp(a, b) AS ab, covar_samp(a, c) AS ac, covar_samp(b, c) AS bc
    FROM complete
),
cells AS (
    SELECT 'star_rating' AS col_a, 'star_rating' AS col_b, 1.0 AS num, sa AS s1, sa AS s2, n FROM m
    UNION ALL SELECT 'star_rating', 'helpful_votes', ab, sa, sb, n FROM m
    UNION ALL SELECT 'star_rating', 'wordCount', ac, sa, sc, n FROM m
    UNION ALL SELECT 'helpful_votes', 'star_rating', ab, sb, sa, n FROM m
    UNION ALL SELECT 'helpful_votes', 'helpful_votes', 1.0, sb, sb, n FROM m
    UNION ALL SELECT 'helpful_votes', 'wordCount', bc, sb, sc, n FROM m
    UNION ALL SELECT 'wordCount', 'star_rating', ac, sc, sa, n FROM m
    UNION ALL SELECT 'wordCount', 'helpful_votes', bc, sc, sb, n FROM m
    UNION ALL SELECT 'wordCount', 'wordCount', 1.0, sc, sc, n FROM m
)
SELECT col_a, col_b,
    CASE WHEN n >= 2 AND s1 > 0 AND s2 > 0
         THEN CASE WHEN col_a = col_b THEN 1.0 ELSE num / (s1 * s2) END END::DOUBLE AS corr
FROM cells
