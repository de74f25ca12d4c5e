-- Good bars of a listing and date that agree in every value, under the listing's spelling.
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
trusted AS (SELECT * FROM good QUALIFY count(*) OVER (PARTITION BY ticker, "Date") = 1)
SELECT * FROM trusted
