WITH weeks AS (
    SELECT area, kuanid, color, week_start, sum(units) AS units FROM sales WHERE area IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT area, kuanid, color, weeks.week_start, sum(near.units) AS level,
        max(sum(near.units)) OVER (PARTITION BY area, kuanid, color) AS top
    FROM weeks JOIN weeks near USING (area, kuanid, color)
    WHERE abs(near.week_start - weeks.week_start) <= 7
    GROUP BY area, kuanid, color, weeks.week_start
),
spans AS (
    SELECT area, kuanid, color, min(week_start) AS mature_from, min(week_start) FILTER (level = top) AS peak_week,
        max(week_start) AS mature_to
    FROM levels
    WHERE 2 * level >= top
    GROUP BY ALL
)
SELECT area, kuanid, color, mature_from, peak_week, mature_to,
    sum(if(move_day < mature_from, units, 0))::BIGINT AS growth_units,
    sum(if(move_day BETWEEN mature_from AND mature_to + 6, units, 0))::BIGINT AS mature_units,
    sum(if(move_day > mature_to + 6, units, 0))::BIGINT AS decline_units,
    sum(if(move_day <= mature_to + 6, quantity, 0))::BIGINT AS stock_left
FROM (SELECT *, if(reasonbian = 'sale' AND quantity < 0, -quantity::BIGINT, 0) AS units FROM readable_movements)
JOIN spans USING (area, kuanid, color)
GROUP BY ALL
