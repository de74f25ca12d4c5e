-- Bar tickers that equal no listed ticker, with their row counts.
SELECT ticker, CAST(count(*) AS BIGINT) AS n_rows
FROM price_bars WHERE ticker NOT IN (SELECT ticker FROM listings)
GROUP BY ticker
