SELECT stockid, kuanid, color,
    sum(quantity)::BIGINT AS on_hand,
    -sum(if(reasonbian = 'sale' AND quantity < 0 AND move_day >= DATE '2020-12-04', quantity, 0))::BIGINT
        AS recent_units,
    4 * on_hand / nullif(recent_units, 0) AS cover_weeks,
    (DATE '2020-12-31' - max(move_day) FILTER (reasonbian = 'sale' AND quantity < 0))::INTEGER AS idle_days
FROM store_movements
WHERE move_day <= DATE '2020-12-31'
GROUP BY stockid, kuanid, color
HAVING on_hand > 0
