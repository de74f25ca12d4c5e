-- Per date: the five largest gains and five largest losses, ties by ticker.
WITH lagged AS (
    SELECT *,
           lag(close) OVER (
               PARTITION BY ticker
               ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                        open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST
           ) AS lag_close
    FROM price_bars
),
with_return AS (
    SELECT *, close / nullif(lag_close, 0) - 1 AS daily_return FROM lagged
),
returns AS (
    SELECT * FROM with_return
    WHERE ticker IS NOT NULL AND "Date" IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open)
      AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low)
      AND close IS NOT NULL AND NOT isnan(close)
      AND volume IS NOT NULL
      AND lag_close IS NOT NULL AND NOT isnan(lag_close)
      AND daily_return IS NOT NULL AND NOT isnan(daily_return)
),
ranked AS (
    SELECT "Date" AS date, ticker, daily_return,
           row_number() OVER (PARTITION BY "Date" ORDER BY daily_return DESC, ticker ASC) AS g,
           row_number() OVER (PARTITION BY "Date" ORDER BY daily_return ASC, ticker ASC) AS l
    FROM returns
)
SELECT date, 'gainer' AS side, CAST(g AS INTEGER) AS rank, ticker, daily_return FROM ranked WHERE g <= 5
UNION ALL
SELECT date, 'loser' AS side, CAST(l AS INTEGER) AS rank, ticker, daily_return FROM ranked WHERE l <= 5
