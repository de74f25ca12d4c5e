-- Per date, the equal-weighted mean simple daily return of all tickers, in
-- percent, rounded to 4 decimals.  Series: one exact ticker ordered by Date
-- (null first), ties by close, volume, open, high, low (nulls first).  Rows with
-- a null or NaN in any column, the previous close or the return are dropped
-- after the lag is taken.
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
