WITH weekly AS (
    SELECT stockid, kuanid, color, greatest(sum(quantity), 0)::BIGINT AS on_hand,
        -sum(if(reasonbian = 'sale' AND quantity < 0 AND (DATE '2020-12-31' - move_day) // 7 = back, quantity, 0))
            AS sold
    FROM store_movements, range(8) AS weeks(back)
    WHERE move_day <= DATE '2020-12-31'
    GROUP BY stockid, kuanid, color, back
)
SELECT stockid, kuanid, color, on_hand, avg(sold) AS weekly_mean,
    ceil(2 * avg(sold) + 1.645 * sqrt(2) * stddev_pop(sold))::BIGINT AS target, target - on_hand AS order_units
FROM weekly
GROUP BY stockid, kuanid, color, on_hand
HAVING order_units > 0
