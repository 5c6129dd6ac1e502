-- Totals per report, grain, window and key over stored partial aggregates.
-- A row stored twice (identical in every column) counts once; totals are
-- summed exactly as decimals with one fractional digit, then made double.
WITH stored AS (
    SELECT DISTINCT load_id, report, grain, window_start, slot, group_key, total, n
    FROM partials
)
SELECT report, grain, window_start, slot, group_key,
       CAST(SUM(CAST(total AS DECIMAL(28, 1))) AS DOUBLE) AS total,
       SUM(n) AS n,
       CASE WHEN report = 'area_delay'
            THEN CAST(SUM(CAST(total AS DECIMAL(28, 1))) AS DOUBLE) / SUM(n) END AS mean,
       COUNT(DISTINCT load_id) AS loads
FROM stored
GROUP BY report, grain, window_start, slot, group_key
