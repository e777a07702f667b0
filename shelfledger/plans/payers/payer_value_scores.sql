WITH payers AS (
    SELECT tender_openid, (DATE '2020-12-31' - max(sale_day))::INTEGER AS days_since_last,
        count(DISTINCT sale_day) AS visit_days, sum(amount) AS total, count(*) OVER () AS payer_count
    FROM latest_lines
    WHERE order_type = 'sale' AND amount IS NOT NULL AND tender_openid IS NOT NULL AND sale_day <= DATE '2020-12-31'
    GROUP BY tender_openid
)
SELECT tender_openid, days_since_last, visit_days, total::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY days_since_last DESC) - 1) // payer_count)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // payer_count)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // payer_count)::INTEGER AS spend_score
FROM payers
