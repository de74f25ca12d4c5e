-- Per date: equal-weighted and traded-value-weighted mean simple return.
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
)
SELECT "Date" AS date, avg(daily_return) AS equal_weighted,
       CASE WHEN sum(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) <> 0
            THEN sum(daily_return * CAST(close AS DOUBLE) * CAST(volume AS DOUBLE))
                 / sum(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) END AS value_weighted
FROM returns GROUP BY "Date"
