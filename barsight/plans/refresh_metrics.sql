-- Rows held by each of the three metric tables after a refresh.
SELECT 'average_daily_return' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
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
UNION ALL
SELECT 'highest_average_traded_value', CAST(count(*) AS BIGINT) FROM (
    SELECT "Date" AS date, avg(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) AS average_traded_value
    FROM price_bars GROUP BY "Date"
    ORDER BY isnan(average_traded_value) DESC NULLS LAST, average_traded_value DESC NULLS LAST, date ASC NULLS LAST
    LIMIT 1
)
UNION ALL
SELECT 'most_volatile_stock', CAST(count(*) AS BIGINT) FROM (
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
        SELECT *,
               CASE WHEN close / nullif(lag_close, 0) > 0 THEN ln(close / nullif(lag_close, 0)) END AS daily_return
        FROM lagged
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
    SELECT ticker, round(stddev_samp(daily_return) * 100, 4) + 0.0 AS annualized_volatility
    FROM returns GROUP BY ticker
)
