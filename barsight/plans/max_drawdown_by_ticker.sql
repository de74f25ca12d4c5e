-- Per ticker: usable bars and the deepest fall of the close below its running peak.
WITH usable AS (
    SELECT ticker, "Date", close FROM price_bars
    WHERE "Date" IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
peaks AS (
    SELECT ticker, close,
           max(close) OVER (PARTITION BY ticker ORDER BY "Date", close
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM usable
)
SELECT ticker, CAST(count(*) AS BIGINT) AS n_bars, min(close / peak - 1) AS max_drawdown
FROM peaks GROUP BY ticker
