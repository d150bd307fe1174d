-- Per file present: rows, review-date span, landing time and largest lag in days.
SELECT file_name, count(*) AS rows, min(review_date) AS earliest_review_date,
    max(review_date) AS latest_review_date, min(ingested_at) AS landed_at,
    CAST(date_diff('day', min(review_date),
        CAST(timezone('UTC', min(ingested_at)) AS DATE)) AS INTEGER) AS max_lag_days
FROM reviews
GROUP BY 1
