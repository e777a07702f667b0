WITH sold AS (
    SELECT stockid AS store_code, date_trunc('month', move_day)::DATE AS month_start,
        sum(-quantity::DECIMAL(20, 0) * price) AS worth
    FROM store_movements
    JOIN (SELECT kuanid, color, min(price) AS price FROM priced_goods GROUP BY ALL) USING (kuanid, color)
    WHERE reasonbian IN ('sale', 'return') AND price IS NOT NULL
    GROUP BY ALL
),
paid AS (
    SELECT store_code, month_start, sum(amount) AS taken
    FROM payment_lines
    WHERE store_code IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY ALL
)
SELECT store_code, month_start, worth::DOUBLE AS list_value, taken::DOUBLE AS takings,
    (coalesce(taken, 0) - coalesce(worth, 0))::DOUBLE AS difference
FROM sold FULL JOIN paid USING (store_code, month_start)
