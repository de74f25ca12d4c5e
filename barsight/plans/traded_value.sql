-- Close times volume of every bar, in double precision.
SELECT ticker, "Date", CAST(close AS DOUBLE) * CAST(volume AS DOUBLE) AS traded_value FROM price_bars
