-- Spellings sharing a trimmed, upper-cased form with another spelling.
WITH per_ticker AS (
    SELECT ticker, upper(trim(ticker, ' ')) AS canonical, CAST(count(*) AS BIGINT) AS n_rows
    FROM price_bars GROUP BY ticker
)
SELECT canonical, ticker, n_rows FROM per_ticker
WHERE canonical IN (SELECT canonical FROM per_ticker GROUP BY canonical HAVING count(*) >= 2)
