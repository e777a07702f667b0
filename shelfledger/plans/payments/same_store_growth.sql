WITH monthly AS (
    SELECT store_code, month_start, sum(amount) AS total
    FROM payment_lines
    WHERE store_code IS NOT NULL AND sale_day IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, count(*) AS stores, count(e.total) AS comparable_stores,
    (sum(m.total) FILTER (e.total IS NOT NULL))::DOUBLE AS amount,
    sum(e.total)::DOUBLE AS amount_year_before,
    CASE WHEN amount_year_before > 0 THEN amount / amount_year_before END AS growth_factor
FROM monthly m LEFT JOIN monthly e ON e.store_code = m.store_code AND e.month_start + INTERVAL 1 YEAR = m.month_start
GROUP BY m.month_start
