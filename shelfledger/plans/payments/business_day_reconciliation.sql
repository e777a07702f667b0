WITH sides AS (
    SELECT store_code, sale_day AS report_day, coalesce(amount, 0) AS calendar, 0 AS trading FROM payment_lines
    UNION ALL
    SELECT store_code, business_day, 0, coalesce(amount, 0) FROM payment_lines
)
SELECT store_code, report_day, sum(calendar)::DOUBLE AS by_sale_date, sum(trading)::DOUBLE AS by_business_date,
    (sum(calendar) - sum(trading))::DOUBLE AS difference
FROM sides
WHERE report_day IS NOT NULL
GROUP BY store_code, report_day
HAVING sum(calendar) <> sum(trading)
