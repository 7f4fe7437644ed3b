-- Per pull: attempts, retryable errors and their ratio.
SELECT dt, count(*) AS total_attempts,
    count(*) FILTER (WHERE status_code IN (429, 500, 502, 503, 504)) AS retryable_errors,
    CAST(count(*) FILTER (WHERE status_code IN (429, 500, 502, 503, 504)) AS DOUBLE) / count(*) AS error_rate
FROM api_request_log GROUP BY dt
