-- Each month the tenth of tickers that gained most over the year before, against all of them.
WITH closes AS (
    SELECT ticker, CAST(date_trunc('month', "Date") AS DATE) AS month, arg_max(close, ("Date", close)) AS c
    FROM price_bars WHERE "Date" IS NOT NULL AND close > 0 AND NOT isnan(close) AND NOT isinf(close) GROUP BY 1, 2
),
eligible AS (
    SELECT m.month, a.ticker, a.c / b.c AS gain, coalesce(n.c / a.c - 1, 0) AS r
    FROM (SELECT DISTINCT month FROM closes) m
    JOIN closes a ON a.month = m.month - INTERVAL 1 MONTH
    JOIN closes b ON b.ticker = a.ticker AND b.month = m.month - INTERVAL 13 MONTH
    LEFT JOIN closes n ON n.ticker = a.ticker AND n.month = m.month
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY gain DESC, ticker) AS place,
                  count(*) OVER (PARTITION BY month) AS n FROM eligible),
months AS (
    SELECT month, count(*) AS n_eligible, count(*) FILTER (place <= ceil(n / 10)) AS n_held,
           avg(r) FILTER (place <= ceil(n / 10)) AS strategy_return, avg(r) AS market_return
    FROM ranked GROUP BY month
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY month) AS strategy_growth,
       product(1 + market_return) OVER (ORDER BY month) AS market_growth
FROM months
