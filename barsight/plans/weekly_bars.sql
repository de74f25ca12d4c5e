-- Trusted bars rolled up to weeks that start on Monday.
WITH listed AS (
    SELECT b.*, coalesce(e.ticker, (SELECT min(l.ticker) FROM listings l
                                    WHERE upper(trim(l.ticker, ' ')) = upper(trim(b.ticker, ' ')) HAVING count(*) = 1)) AS listing
    FROM price_bars b LEFT JOIN listings e ON e.ticker = b.ticker
),
good AS (
    SELECT DISTINCT listing AS ticker, "Date", open, high, low, close, volume FROM listed
    WHERE listing IS NOT NULL AND "Date" IS NOT NULL AND close > 0 AND NOT isnan(close) AND volume >= 0
      AND NOT coalesce(high < low AND NOT isnan(high) AND NOT isnan(low), false)
),
trusted AS (SELECT * FROM good QUALIFY count(*) OVER (PARTITION BY ticker, "Date") = 1),
clean AS (SELECT *, CASE WHEN NOT isnan(high) THEN high END AS h, CASE WHEN NOT isnan(low) THEN low END AS l,
                 CAST(date_trunc('week', "Date") AS DATE) AS week_start FROM trusted),
ends AS (SELECT *, row_number() OVER (PARTITION BY ticker, week_start ORDER BY "Date") AS first,
                row_number() OVER (PARTITION BY ticker, week_start ORDER BY "Date" DESC) AS last FROM clean)
SELECT ticker, week_start, count(*) AS n_days, max(open) FILTER (first = 1) AS open, max(h) AS high, min(l) AS low,
       max(close) FILTER (last = 1) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM ends GROUP BY ticker, week_start
