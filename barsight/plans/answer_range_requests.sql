-- Every valid logged range request with each stored average daily return in its range.
WITH checked AS (
    SELECT request_id,
           CASE WHEN from_date IS NULL OR to_date IS NULL THEN 'missing_bound'
                WHEN NOT (regexp_full_match(from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND regexp_full_match(to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) THEN 'bad_pattern'
                WHEN try_cast(from_date AS DATE) IS NULL OR try_cast(to_date AS DATE) IS NULL THEN 'no_such_date'
                WHEN CAST(from_date AS DATE) > CAST(to_date AS DATE) THEN 'reversed'
           END AS reason
    FROM range_requests WHERE endpoint = '/metrics/daily-average-return'
),
stored AS (
    WITH lagged AS (
        SELECT *,
               lag(close) OVER (
                   PARTITION BY ticker
                   ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                            open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
               ) AS lag_close
        FROM price_bars
    ),
    returns AS (
        SELECT *, close / nullif(lag_close, 0) - 1 AS daily_return
        FROM lagged
    )
    SELECT "Date" AS date, round(avg(daily_return) * 100, 4) + 0.0 AS average_return
    FROM returns
    WHERE ticker IS NOT NULL AND "Date" IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open)
      AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low)
      AND close IS NOT NULL AND NOT isnan(close)
      AND volume IS NOT NULL
      AND lag_close IS NOT NULL AND NOT isnan(lag_close)
      AND daily_return IS NOT NULL AND NOT isnan(daily_return)
    GROUP BY "Date"
)
SELECT c.request_id, s.date, s.average_return
FROM checked c
JOIN range_requests r ON r.request_id = c.request_id
JOIN stored s ON s.date BETWEEN CAST(r.from_date AS DATE) AND CAST(r.to_date AS DATE)
WHERE c.reason IS NULL
