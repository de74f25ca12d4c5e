-- OLS of the next 20 returns' volatility on the trailing 20 returns' volatility.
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
),
ordered AS (
    SELECT ticker, daily_return,
           row_number() OVER w AS pos,
           count(*) OVER (PARTITION BY ticker) AS n,
           stddev_samp(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * 100 AS v
    FROM returns
    WINDOW w AS (PARTITION BY ticker ORDER BY "Date", close, volume, open, high, low)
),
pairs AS (
    SELECT a.v AS x, b.v AS y FROM ordered a JOIN ordered b ON a.ticker = b.ticker AND b.pos = a.pos + 20
    WHERE a.pos >= 20
)
SELECT CAST(count(*) AS BIGINT) AS n_samples,
       avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) AS intercept,
       covar_samp(x, y) / var_samp(x) AS slope,
       covar_samp(x, y) * covar_samp(x, y) / (var_samp(x) * var_samp(y)) AS r2
FROM pairs
