-- Bar history with every settled feed bar replacing the bars of its ticker and date.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date" ORDER BY event_ts DESC, update_id DESC) AS rn
    FROM bar_updates WHERE status IN ('final', 'correction')
),
settled AS (SELECT ticker, "Date", open, high, low, close, volume FROM ranked WHERE rn = 1),
merged AS (
    SELECT ticker, "Date", open, high, low, close, volume FROM price_bars b
    WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.ticker = b.ticker AND s."Date" = b."Date")
    UNION ALL
    SELECT ticker, "Date", open, high, low, close, volume FROM settled
)
SELECT * FROM merged
