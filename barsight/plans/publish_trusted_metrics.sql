-- Per date of the merged history: trusted and rejected bars, and the mean return with and without the rejected ones.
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
),
listed AS (
    SELECT b.*, coalesce(e.ticker, (SELECT min(l.ticker) FROM listings l
                                    WHERE upper(trim(l.ticker, ' ')) = upper(trim(b.ticker, ' ')) HAVING count(*) = 1)) AS listing
    FROM merged b LEFT JOIN listings e ON e.ticker = b.ticker
),
good AS (
    SELECT DISTINCT listing AS ticker, "Date", open, high, low, close, volume FROM listed
    WHERE listing IS NOT NULL AND "Date" IS NOT NULL AND close > 0 AND NOT isnan(close) AND volume >= 0
      AND NOT coalesce(high < low AND NOT isnan(high) AND NOT isnan(low), false)
),
trusted AS (SELECT * FROM good QUALIFY count(*) OVER (PARTITION BY ticker, "Date") = 1),
rejected AS (
    SELECT l."Date" AS date, count(*) - count(*) FILTER (EXISTS (
        SELECT 1 FROM trusted t WHERE t.ticker = l.listing AND t."Date" = l."Date" AND l.close > 0 AND l.volume >= 0
            AND NOT isnan(l.close) AND NOT coalesce(l.high < l.low AND NOT isnan(l.high) AND NOT isnan(l.low), false))) AS n_quarantined
    FROM listed l GROUP BY 1
),
trusted_means AS (
    SELECT "Date" AS date, round(avg(close / nullif(lag_close, 0) - 1) * 100, 4) + 0.0 AS average_return
    FROM (
        SELECT *, lag(close) OVER (
            PARTITION BY ticker
            ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                     open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST) AS lag_close
        FROM trusted
    )
    WHERE ticker IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close / nullif(lag_close, 0) - 1)
    GROUP BY "Date"
),
merged_means AS (
    SELECT "Date" AS date, round(avg(close / nullif(lag_close, 0) - 1) * 100, 4) + 0.0 AS average_return
    FROM (
        SELECT *, lag(close) OVER (
            PARTITION BY ticker
            ORDER BY "Date" ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                     open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST) AS lag_close
        FROM merged
    )
    WHERE ticker IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close / nullif(lag_close, 0) - 1)
    GROUP BY "Date"
)
SELECT r.date, coalesce(n, 0) AS n_trusted, n_quarantined, t.average_return, m.average_return AS raw_return
FROM rejected r
LEFT JOIN (SELECT "Date" AS date, count(*) AS n FROM trusted GROUP BY 1) c ON c.date = r.date
LEFT JOIN trusted_means t ON t.date = r.date
LEFT JOIN merged_means m ON m.date = r.date
WHERE r.date IS NOT NULL
