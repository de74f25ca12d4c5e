-- Per ticker and month: the month's last close and its return on the previous traded month.
WITH usable AS (
    SELECT ticker, "Date", close FROM price_bars
    WHERE "Date" IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
months AS (
    SELECT ticker, CAST(date_trunc('month', "Date") AS DATE) AS month,
           arg_max(close, ("Date", close)) AS month_close
    FROM usable GROUP BY 1, 2
),
lagged AS (
    SELECT *, lag(month_close) OVER (PARTITION BY ticker ORDER BY month) AS prev_close FROM months
)
SELECT ticker, month, month_close, month_close / prev_close - 1 AS monthly_return
FROM lagged WHERE prev_close IS NOT NULL
