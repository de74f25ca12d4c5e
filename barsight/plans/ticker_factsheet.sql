-- Latest close and the past year's figures of every listed ticker, over trusted bars.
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
steps AS (
    SELECT *, "Date" > (SELECT max("Date") FROM trusted) - 365 AS recent,
           lag(close) OVER (PARTITION BY ticker ORDER BY "Date") AS before
    FROM trusted
),
figures AS (
    SELECT ticker, max("Date") AS last_date, arg_max(close, "Date") AS last_close,
           min(close) FILTER (recent) AS low_1y, max(close) FILTER (recent) AS high_1y,
           avg(close * volume) FILTER (recent) AS mean_traded_value,
           round(stddev_samp(ln(close / before)) FILTER (recent) * 100, 4) AS volatility_1y,
           CASE WHEN bool_or(recent) THEN arg_max(close, "Date") / (arg_max(close, "Date") FILTER (NOT recent)) - 1 END AS return_1y
    FROM steps GROUP BY ticker
)
SELECT l.ticker, l.name, l.sector, f.* EXCLUDE (ticker),
       CASE WHEN l.sector IS NOT NULL AND return_1y IS NOT NULL THEN 1 + (
           SELECT count(*) FROM listings o JOIN figures g ON g.ticker = o.ticker WHERE o.sector = l.sector AND g.return_1y > f.return_1y
       ) END AS sector_rank
FROM listings l LEFT JOIN figures f ON f.ticker = l.ticker
