-- Average return of each feed date over the history as known that evening (UTC) and as known now.
WITH days AS (SELECT DISTINCT "Date" AS as_of FROM bar_updates WHERE "Date" IS NOT NULL),
evenings AS (
    SELECT as_of, CAST(as_of + 1 AS TIMESTAMP) AS until FROM days
    UNION ALL SELECT DATE '9999-01-01', TIMESTAMP '9999-01-01'
),
settled AS (
    SELECT as_of, ticker, "Date", open, high, low, close, volume
    FROM evenings JOIN (SELECT DISTINCT * FROM bar_updates WHERE status IN ('final', 'correction')) u
        ON u.received_at AT TIME ZONE 'UTC' < until
    QUALIFY row_number() OVER (PARTITION BY as_of, ticker, "Date" ORDER BY event_ts DESC, update_id DESC) = 1
),
recent AS (
    -- Only a ticker's last rows of September can be the row before a date of the feed.
    SELECT * FROM price_bars
    QUALIFY "Date" >= (SELECT min(as_of) FROM days) OR dense_rank() OVER (
        PARTITION BY ticker, "Date" >= (SELECT min(as_of) FROM days) ORDER BY "Date" DESC NULLS LAST) = 1
),
merged AS (
    SELECT as_of, b.ticker, b."Date", b.open, b.high, b.low, b.close, b.volume FROM evenings CROSS JOIN recent b
    WHERE NOT EXISTS (SELECT 1 FROM settled s WHERE s.as_of = evenings.as_of AND s.ticker = b.ticker AND s."Date" = b."Date")
    UNION ALL SELECT * FROM settled
),
lagged AS (
    SELECT *, lag(close) OVER (
        PARTITION BY as_of, ticker
        ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                 open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST) AS lag_close
    FROM merged
),
returns AS (SELECT *, close / nullif(lag_close, 0) - 1 AS daily_return FROM lagged),
means AS (
    SELECT as_of, "Date", round(avg(daily_return) * 100, 4) + 0.0 AS average_return
    FROM returns
    WHERE ticker IS NOT NULL AND "Date" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND volume IS NOT NULL AND daily_return IS NOT NULL AND NOT isnan(daily_return)
    GROUP BY as_of, "Date"
)
SELECT d.as_of AS date, f.average_return AS first_return, c.average_return AS current_return,
       round(c.average_return - f.average_return, 4) + 0.0 AS change
FROM days d
LEFT JOIN means f ON f.as_of = d.as_of AND f."Date" = d.as_of
LEFT JOIN means c ON c.as_of = DATE '9999-01-01' AND c."Date" = d.as_of
