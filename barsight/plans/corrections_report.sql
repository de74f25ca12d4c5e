-- Corrected ticker-days with the latest final and latest correction close.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, "Date", status ORDER BY event_ts DESC, update_id DESC) AS rn
    FROM bar_updates WHERE status IN ('final', 'correction')
),
corrected AS (SELECT ticker, "Date", close AS corrected_close FROM ranked WHERE status = 'correction' AND rn = 1),
final AS (SELECT ticker, "Date", close AS final_close FROM ranked WHERE status = 'final' AND rn = 1)
SELECT c.ticker, c."Date", f.final_close, c.corrected_close, c.corrected_close - f.final_close AS close_change
FROM corrected c LEFT JOIN final f ON c.ticker = f.ticker AND c."Date" = f."Date"
