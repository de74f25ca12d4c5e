-- Per listed ticker and year: open exchange days within its listing and the bar history,
-- how many of them have a bar, and the share.
WITH last_bar AS (SELECT max("Date") AS last FROM price_bars),
expected AS (
    SELECT l.ticker, l.exchange, CAST(d.day AS DATE) AS day
    FROM listings l, last_bar,
         LATERAL (SELECT unnest(generate_series(l.listed_on,
                   least(coalesce(l.delisted_on - 1, last_bar.last), last_bar.last), INTERVAL 1 DAY)) AS day) d
),
open_days AS (
    SELECT e.* FROM expected e
    WHERE isodow(e.day) < 6
      AND NOT EXISTS (SELECT 1 FROM trading_days t WHERE t.exchange = e.exchange AND t.day = e.day AND t.session = 'closed')
),
traded AS (SELECT DISTINCT ticker, "Date" AS day FROM price_bars WHERE "Date" IS NOT NULL)
SELECT o.ticker, o.exchange, CAST(year(o.day) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS open_days,
       CAST(count(t.day) AS BIGINT) AS traded_days,
       count(t.day) / count(*) AS coverage
FROM open_days o LEFT JOIN traded t ON t.ticker = o.ticker AND t.day = o.day
GROUP BY o.ticker, o.exchange, year(o.day)
