-- Metric requests per UTC day and endpoint, and how many a cache emptied at midnight would leave to query.
WITH ranges AS (
    SELECT request_id, received_at, CAST(received_at AS DATE) AS day, try_cast(from_date AS DATE) AS lo, try_cast(to_date AS DATE) AS hi
    FROM range_requests
    WHERE endpoint = '/metrics/daily-average-return' AND regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(from_date AS DATE) <= try_cast(to_date AS DATE)
),
dates AS (SELECT *, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS date FROM ranges),
asked AS (
    SELECT DISTINCT d.request_id FROM dates d
    WHERE NOT EXISTS (SELECT 1 FROM ranges e WHERE e.day = d.day AND d.date BETWEEN e.lo AND e.hi
                      AND (e.received_at, e.request_id) < (d.received_at, d.request_id))
),
counts AS (
    SELECT day, '/metrics/daily-average-return' AS endpoint, count(*) AS n_requests, count(a.request_id) AS n_queries
    FROM ranges r LEFT JOIN asked a ON a.request_id = r.request_id GROUP BY day
    UNION ALL
    SELECT CAST(received_at AS DATE), endpoint, count(*), 1 FROM range_requests
    WHERE endpoint IN ('/metrics/most-valuable-day', '/metrics/most-volatile') GROUP BY 1, 2
)
SELECT *, 10 * (n_requests - n_queries) AS saved_mb FROM counts
