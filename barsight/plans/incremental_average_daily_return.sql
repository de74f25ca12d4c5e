-- Average daily return over the merged history, dates from 2024-10-01.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY event_ts DESC, update_id DESC) AS rn
    FROM bar_updates WHERE status IN ('final', 'correction')
),
settled AS (SELECT ticker, "Date", open, high, low, close, volume FROM ranked WHERE rn = 1),
merged AS (
    SELECT ticker, "Date", open, high, low, close, volume FROM price_bars b
    WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.ticker = b.ticker AND s."Date" = b."Date")
    UNION ALL
    SELECT ticker, "Date", open, high, low, close, volume FROM settled
),
lagged AS (
    SELECT *,
           lag(close) OVER (
               PARTITION BY ticker
               ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                        open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
           ) AS lag_close
    FROM merged
),
returns AS (SELECT *, close / nullif(lag_close, 0) - 1 AS daily_return FROM lagged)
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
  AND "Date" >= DATE '2024-10-01'
GROUP BY "Date"
