-- Per ticker: defect counts over all rows, repeats included.
WITH distinct_rows AS (
    SELECT ticker, count(*) AS n FROM (SELECT DISTINCT * FROM price_bars) GROUP BY ticker
)
SELECT b.ticker,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS BIGINT) AS missing_close,
       CAST(count(*) FILTER (WHERE close <= 0 AND NOT isnan(close)) AS BIGINT) AS nonpositive_close,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS null_volume,
       CAST(count(*) FILTER (WHERE high < low AND NOT isnan(high) AND NOT isnan(low)) AS BIGINT) AS high_below_low,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM price_bars b JOIN distinct_rows d ON b.ticker = d.ticker
GROUP BY b.ticker
