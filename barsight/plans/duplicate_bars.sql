-- Ticker-date pairs with more than one row: rows, distinct versions, conflict flag.
WITH versions AS (
    SELECT ticker, "Date", count(*) AS copies
    FROM price_bars WHERE "Date" IS NOT NULL
    GROUP BY ticker, "Date", open, high, low, close, volume
)
SELECT ticker, "Date", CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       count(*) > 1 AS conflicting
FROM versions GROUP BY ticker, "Date" HAVING sum(copies) > 1
