WITH regions AS (
    SELECT stockid, move_day, area
    FROM movements
    WHERE stockid IS NOT NULL AND area IS NOT NULL AND move_day IS NOT NULL
    GROUP BY stockid, move_day, area
    QUALIFY row_number() OVER (PARTITION BY stockid, move_day ORDER BY count(*) DESC, area) = 1
)
SELECT area, sale_day, count(*) AS line_count, count(DISTINCT store_code) AS stores, sum(amount)::DOUBLE AS amount
FROM payment_lines ASOF LEFT JOIN regions ON store_code = stockid AND sale_day >= move_day
WHERE sale_day IS NOT NULL
GROUP BY area, sale_day
