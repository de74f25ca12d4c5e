-- Per ticker with at least 20 returns: beta and correlation to the equal-weighted market.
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
market AS (SELECT "Date", avg(daily_return) AS m FROM returns GROUP BY "Date"),
pairs AS (SELECT r.ticker, r.daily_return AS x, m.m AS y FROM returns r JOIN market m ON r."Date" = m."Date"),
stats AS (
    SELECT ticker, count(*) AS n, covar_samp(x, y) AS c, var_samp(y) AS vy, var_samp(x) AS vx, corr(x, y) AS rho
    FROM pairs GROUP BY ticker
)
SELECT ticker, CAST(n AS BIGINT) AS n,
       CASE WHEN vy > 0 THEN c / vy END AS beta,
       CASE WHEN vy > 0 AND vx > 0 THEN rho END AS correlation
FROM stats WHERE n >= 20
