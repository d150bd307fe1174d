-- Distinct trimmed manifest names and how many lines list each.
SELECT file_name, count(*) AS times_listed
FROM (SELECT trim(file_name, ' ' || chr(9) || chr(13) || chr(10)) AS file_name FROM review_manifest)
WHERE file_name <> ''
GROUP BY 1
