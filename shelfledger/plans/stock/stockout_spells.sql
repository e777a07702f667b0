WITH closings AS (
    SELECT stockid, kuanid, color, move_day,
        sum(sum(quantity)) OVER (PARTITION BY stockid, kuanid, color ORDER BY move_day) AS closing
    FROM store_movements
    GROUP BY stockid, kuanid, color, move_day
),
spells AS (
    SELECT stockid, kuanid, color, move_day AS start_day,
        min(if(closing > 0, move_day, NULL)) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_day
    FROM closings
    WINDOW series AS (PARTITION BY stockid, kuanid, color ORDER BY move_day)
    QUALIFY closing <= 0 AND lag(closing) OVER series > 0
)
SELECT stockid, kuanid, color, start_day, end_day, (end_day - start_day)::INTEGER AS days_out,
    min(closing)::BIGINT AS lowest_balance
FROM spells JOIN closings USING (stockid, kuanid, color)
WHERE move_day >= start_day AND (move_day < end_day OR end_day IS NULL)
GROUP BY ALL
