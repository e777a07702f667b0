WITH arrivals AS (
    SELECT stockid, kuanid, color, DATE '2020-12-31' - move_day AS age, quantity,
        sum(quantity) OVER series AS stock,
        sum(greatest(quantity, 0)) OVER (series ORDER BY move_day DESC ROWS UNBOUNDED PRECEDING) - quantity AS newer
    FROM store_movements
    WHERE move_day <= DATE '2020-12-31'
    WINDOW series AS (PARTITION BY stockid, kuanid, color)
)
SELECT stockid,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END
        AS age_band,
    sum(least(quantity, stock - newer))::BIGINT AS units,
    count(DISTINCT (kuanid, color)) AS products
FROM arrivals
WHERE quantity > 0 AND stock > newer
GROUP BY ALL
