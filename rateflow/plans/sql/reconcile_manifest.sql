-- Listed names against files present: loaded, listed_empty or unlisted.
WITH listed AS (
    SELECT file_name, count(*) AS times_listed
    FROM (SELECT trim(file_name, ' ' || chr(9) || chr(13) || chr(10)) AS file_name FROM review_manifest)
    WHERE file_name <> ''
    GROUP BY 1
),
present AS (
    SELECT file_name, count(*) AS review_rows FROM reviews GROUP BY 1
)
SELECT coalesce(l.file_name, p.file_name) AS file_name,
    CAST(coalesce(l.times_listed, 0) AS BIGINT) AS times_listed,
    CAST(coalesce(p.review_rows, 0) AS BIGINT) AS review_rows,
    CASE WHEN coalesce(l.times_listed, 0) > 0 AND coalesce(p.review_rows, 0) > 0 THEN 'loaded'
         WHEN coalesce(l.times_listed, 0) > 0 THEN 'listed_empty'
         ELSE 'unlisted' END AS status
FROM listed l FULL OUTER JOIN present p ON l.file_name = p.file_name
