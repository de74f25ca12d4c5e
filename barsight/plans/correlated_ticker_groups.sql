-- Connected components of the most traded tickers linked by correlation >= 0.6.
WITH RECURSIVE lagged AS (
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
traded AS (
    SELECT ticker, sum(CAST(close AS DOUBLE) * CAST(volume AS DOUBLE)) AS tv
    FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL
    GROUP BY ticker
),
universe AS (SELECT ticker FROM traded ORDER BY tv DESC, ticker ASC LIMIT 200),
r AS (
    SELECT ticker, "Date", avg(daily_return) AS r FROM returns
    WHERE ticker IN (SELECT ticker FROM universe) GROUP BY ticker, "Date"
),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, CAST(count(*) AS BIGINT) AS n,
           CASE WHEN var_pop(a.r) > 0 AND var_pop(b.r) > 0 THEN corr(a.r, b.r) END AS correlation
    FROM r a JOIN r b ON a."Date" = b."Date" AND a.ticker < b.ticker
    GROUP BY a.ticker, b.ticker HAVING count(*) >= 60
),
edges AS (
    SELECT ticker_a AS src, ticker_b AS dst FROM pairs WHERE correlation >= 0.6
    UNION ALL
    SELECT ticker_b, ticker_a FROM pairs WHERE correlation >= 0.6
),
reach(node, label) AS (
    SELECT ticker, ticker FROM universe
    UNION
    SELECT e.dst, reach.label FROM reach JOIN edges e ON reach.node = e.src
),
groups AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS ticker, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM groups
