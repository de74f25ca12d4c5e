-- All loaded bar rows.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM price_bars
