WITH RECURSIVE weekly AS MATERIALIZED (
    SELECT stockid, kuanid, color, week_start, sum(quantity)::BIGINT AS net_change,
        row_number() OVER (PARTITION BY stockid, kuanid, color ORDER BY week_start) AS step
    FROM store_movements
    GROUP BY stockid, kuanid, color, week_start
),
replayed AS (
    SELECT *, net_change AS booked FROM weekly WHERE step = 1
    UNION ALL
    SELECT w.*, greatest(r.booked, 0) + w.net_change
    FROM weekly w JOIN replayed r USING (stockid, kuanid, color)
    WHERE w.step = r.step + 1
)
SELECT stockid, kuanid, color, week_start, net_change, greatest(booked, 0) AS balance, greatest(-booked, 0) AS shortfall
FROM replayed
