-- Every bar with the first validation rule it breaks, or null when clean.
SELECT *,
       CASE WHEN "Date" IS NULL THEN 'null_date'
            WHEN close IS NULL OR isnan(close) THEN 'missing_close'
            WHEN close <= 0 THEN 'nonpositive_close'
            WHEN volume IS NULL THEN 'missing_volume'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN high < low AND NOT isnan(high) AND NOT isnan(low) THEN 'high_below_low'
       END AS reason
FROM price_bars
