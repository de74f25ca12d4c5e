-- One row per revision id: redelivered revisions are identical rows.
SELECT DISTINCT * FROM bar_updates
