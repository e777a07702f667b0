WITH compared AS (
    SELECT activity_id, amount,
        avg(amount) FILTER (activity_id IS NULL) OVER (PARTITION BY store_code, month_start) AS usual_payment
    FROM clean_latest_lines
    WHERE order_type = 'sale' AND store_code IS NOT NULL AND sale_day IS NOT NULL AND amount > 0
)
SELECT activity_id, count(*) AS line_count, sum(amount)::DOUBLE AS amount, fsum(usual_payment) AS expected_amount,
    sum(amount)::DOUBLE / expected_amount AS uplift_factor
FROM compared
WHERE activity_id IS NOT NULL AND usual_payment IS NOT NULL
GROUP BY activity_id
