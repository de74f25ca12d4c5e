-- Dated bars of listed tickers that fall before the listing day or on or after the delisting day.
SELECT b.ticker, b."Date", l.listed_on, l.delisted_on,
       CASE WHEN b."Date" < l.listed_on THEN 'before_listing' ELSE 'after_delisting' END AS issue
FROM price_bars b JOIN listings l ON b.ticker = l.ticker
WHERE b."Date" IS NOT NULL
  AND (b."Date" < l.listed_on OR (l.delisted_on IS NOT NULL AND b."Date" >= l.delisted_on))
